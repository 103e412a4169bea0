"""Fit a factorization machine (Rendle, 2010) on a sparse document-term matrix.

Most of the vocabulary is uninformative, and unconstrained gradient descent would overfit to it. Every term
therefore starts at zero and joins the active set, which has no size limit, only when the residuals support
it: individually through its gradient, or through interactions (see ``pair_search``). Gradient descent and
feature selection alternate until there are no more terms to add.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from closebook.llm.pair_search import Incidence, find_interaction_direction

# As in the Schwarz criterion (BIC), a term's chi-square must exceed this multiple of log(number of texts).
TERM_SIGNIFICANCE_THRESHOLD = 1.5

_TEXTS_PER_BLOCK = 128
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
_WEIGHT_PENALTY = 0.5
_FACTOR_PENALTY = 4.0


class TermMatrix:
    """A sparse matrix with one row per text, stored as COO blocks of (row within block, column, value)."""

    def __init__(
        self,
        blocks: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]],
        shape: tuple[int, int],
    ):
        self.blocks, self.shape = blocks, shape
        self.spans = [
            slice(*bounds)
            for bounds in pairwise([*range(0, shape[0], _TEXTS_PER_BLOCK), shape[0]])
        ]

    @classmethod
    def of(
        cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> tuple["TermMatrix", np.ndarray]:
        """Build a matrix from (term hashes, values) rows and return it with the sorted term hashes of its columns."""
        batches = [
            rows[start : start + _TEXTS_PER_BLOCK]
            for start in range(0, len(rows), _TEXTS_PER_BLOCK)
        ]
        terms = np.sort(np.concatenate([hashes for hashes, _ in rows]))
        terms = terms[np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)]]
        blocks = []
        for batch in batches:
            hashes, values = map(np.concatenate, zip(*batch))
            block_terms, inverse = np.unique(hashes, return_inverse=True)
            row_indices = np.arange(len(batch), dtype=np.uint8).repeat(
                [len(hashes) for hashes, _ in batch]
            )
            blocks.append(
                (
                    row_indices,
                    terms.searchsorted(block_terms).astype(np.int32)[inverse],
                    values,
                )
            )
        return cls(blocks, (len(rows), len(terms))), terms

    def only(self, mask: np.ndarray) -> "TermMatrix":
        """Return the submatrix of columns selected by a boolean mask."""
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        blocks = []
        for rows, columns, values in self.blocks:
            selected = np.flatnonzero(mask.take(columns))
            blocks.append(
                (rows[selected], new_indices[columns[selected]], values[selected])
            )
        return TermMatrix(blocks, (self.shape[0], int(mask.sum())))

    def incidence(self) -> Incidence:
        """Return the coordinates of the nonzero entries."""
        row_indices = [
            rows + np.int32(span.start)
            for (rows, _, _), span in zip(self.blocks, self.spans)
        ]
        return Incidence(
            np.concatenate(row_indices),
            np.concatenate([block[1] for block in self.blocks]),
            self.shape,
        )

    def per_term(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the weighted column sums, with each matrix value raised to ``power``."""
        sums = np.zeros(self.shape[1])
        for (rows, columns, values), span in zip(self.blocks, self.spans):
            np.add.at(sums, columns, values**power * row_weights[span].take(rows))
        return sums

    def dense(self, block_index: int) -> np.ndarray:
        """Return one block as a dense array."""
        (rows, columns, values), span = (
            self.blocks[block_index],
            self.spans[block_index],
        )
        block = np.zeros((span.stop - span.start, self.shape[1]), np.float32)
        block[rows, columns] = values
        return block


@dataclass
class Machine:
    """A factorization machine: a bias, plus a linear weight and a latent vector per term."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: TermMatrix,
        labels: np.ndarray,
        interaction_mask: np.ndarray,
        n_factors: int,
        steps: int,
        seed: int = 0,
    ) -> tuple["Machine", np.ndarray]:
        """Fit to 0/1 ``labels`` and return the model and its active columns.

        Only terms in ``interaction_mask`` are searched for pairwise interactions.
        """
        rng, (n_texts, n_terms), ones = (
            np.random.default_rng(seed),
            matrix.shape,
            np.ones(len(labels)),
        )
        centered_norms = np.sqrt(
            np.maximum(
                matrix.per_term(ones, 2) - matrix.per_term(ones) ** 2 / n_texts, 0
            )
        )
        odds = (labels.sum() + 0.5) / (n_texts - labels.sum() + 0.5)
        model = cls(
            float(np.log(odds)),
            np.zeros(0, np.float32),
            np.zeros((0, n_factors), np.float32),
        )
        (active, tried), residuals = np.zeros((2, n_terms), bool), labels - labels.mean(
            dtype=float
        )
        incidence = matrix.only(interaction_mask).incidence()
        unused_factors = list(range(n_factors))
        while True:
            thresholds = (
                np.sqrt(TERM_SIGNIFICANCE_THRESHOLD * np.log(n_texts) * residuals.var())
                * centered_norms
            )
            # Require a gradient above 1, which a single text could produce on its own.
            significant = np.abs(
                matrix.per_term(residuals - residuals.mean())
            ) > np.maximum(thresholds, 1)
            loadings = np.zeros(n_terms)
            if tried[significant].all():
                loadings[interaction_mask] = (
                    find_interaction_direction(incidence, residuals, rng)
                    if unused_factors
                    else 0
                )
                if not loadings.any():
                    return model, np.flatnonzero(active)
            was_active = active
            active = active | significant | (loadings != 0)
            model = model._widened(was_active[active], rng)
            tried = tried | active
            if loadings.any():
                model.vectors[:, unused_factors.pop()] = loadings[active]
            residuals = model._descend(matrix.only(active), labels, steps)
            nonzero = (model.weights != 0) | model.vectors.any(axis=1)
            model, active[np.flatnonzero(active)] = model.only(nonzero), nonzero

    def only(self, terms: np.ndarray) -> "Machine":
        """Return the model restricted to the selected terms."""
        return Machine(self.bias, self.weights[terms], self.vectors[terms])

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Predict each row's probability as the sigmoid of the summed bias, linear terms and pairwise interactions."""
        interactions = np.square(x @ self.vectors).sum(axis=-1) - np.square(
            x
        ) @ np.square(self.vectors).sum(axis=1)
        return (1 + np.tanh((self.bias + x @ self.weights + interactions / 2) / 2)) / 2

    def slopes(self, x: np.ndarray, labels: np.ndarray) -> "Machine":
        """Compute the gradient of the summed logistic loss."""
        error = self.chances(x) - labels
        vector_grads = (
            x.T @ (error[:, None] * (x @ self.vectors))
            - (error @ np.square(x))[:, None] * self.vectors
        )
        return Machine(float(error.sum()), error @ x, vector_grads)

    def _widened(self, is_existing: np.ndarray, rng: np.random.Generator) -> "Machine":
        weights = np.zeros(len(is_existing), np.float32)
        vectors = rng.normal(0, 0.01, (len(is_existing), self.vectors.shape[1])).astype(
            np.float32
        )
        weights[is_existing] = self.weights
        vectors[is_existing] += self.vectors
        return Machine(self.bias, weights, vectors)

    def _descend(
        self, matrix: TermMatrix, labels: np.ndarray, steps: int
    ) -> np.ndarray:
        """Minimize the loss with proximal AdaGrad, cycling through the blocks, and return the residuals.

        A lasso penalty on each weight and a group lasso penalty on each vector shrink uninformative
        terms to exactly zero; otherwise their noise would accumulate over a long text. The vector
        penalty ramps up gradually, because all-zero vectors have zero gradient and cannot recover.
        """
        bias_accumulator, (weight_accumulator, vector_accumulator) = 1.0, np.ones(
            (2, matrix.shape[1]), np.float32
        )
        for step in range(steps):
            block_index = step % len(matrix.blocks)
            x = matrix.dense(block_index)
            grads = self.slopes(x, labels[matrix.spans[block_index]])
            batch_fraction = len(x) / len(labels)
            bias_accumulator += grads.bias**2
            self.bias -= _LEARNING_RATE * grads.bias / bias_accumulator**0.5
            weight_accumulator += np.square(grads.weights)
            rate = _LEARNING_RATE / np.sqrt(weight_accumulator)
            updated = self.weights - rate * grads.weights
            self.weights = _soft_threshold_rows(
                updated[:, None], rate * _WEIGHT_PENALTY * batch_fraction
            )[:, 0]
            vector_accumulator += np.square(grads.vectors).sum(axis=1)
            rate = _FACTOR_LEARNING_RATE / np.sqrt(vector_accumulator)
            updated = self.vectors - rate[:, None] * grads.vectors
            self.vectors = _soft_threshold_rows(
                updated, rate * _FACTOR_PENALTY * batch_fraction * (step + 1) / steps
            )
        probabilities = [
            self.chances(matrix.dense(block_index))
            for block_index in range(len(matrix.blocks))
        ]
        return labels - np.concatenate(probabilities, dtype=float)


def _soft_threshold_rows(rows: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each row's L2 norm by its threshold, clamping at zero."""
    norms = np.linalg.norm(rows, axis=1)
    return rows * (1 - thresholds / np.maximum(norms, thresholds))[:, None]
