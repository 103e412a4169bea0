"""Find pairwise word interactions to initialize a latent factor (Blondel, Fujino and Ueda, 2015).

The loss decreases fastest along the leading eigenvector of the word co-occurrence matrix, with each text
weighted by its residual. Noise from random co-occurrences grows with the ratio of vocabulary size to sample
size. The search therefore uses progressively larger sets of the most frequent words, stopping once there are
as many words as texts and noise would mask any interaction. A direction is accepted only if it is also
significant on held-out texts.
"""

from collections.abc import Callable

import numpy as np

# Z-score thresholds for a direction's fit on held-out texts, and for a word's contribution to that direction.
FACTOR_SIGNIFICANCE_THRESHOLD = 3.5
WORD_SIGNIFICANCE_THRESHOLD = 4.0

LinearOperator = Callable[[np.ndarray], np.ndarray]

_HOLDOUT_INTERVAL = 10
_MIN_CANDIDATE_WORDS = 64
_NUM_TOPICS = 8
_TOPIC_STEPS = 20
_DIRECTION_STEPS = 40
_SPARSIFICATION_STEPS = 15


class Incidence:
    """A sparse text-word incidence matrix, stored as (text, word) coordinates sorted by text."""

    def __init__(self, texts: np.ndarray, words: np.ndarray, shape: tuple[int, int]):
        self.texts = texts
        self.words = words
        self.shape = shape

    def only(self, word_mask: np.ndarray) -> "Incidence":
        """Return the submatrix for the words selected by a boolean mask."""
        entry_mask = word_mask[self.words]
        reindexed_words = (np.cumsum(word_mask) - 1)[self.words[entry_mask]]
        return Incidence(
            self.texts[entry_mask].astype(np.intp),
            reindexed_words,
            (self.shape[0], int(word_mask.sum())),
        )

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words in each text."""
        return np.bincount(self.texts, word_values.take(self.words), self.shape[0])

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Sum ``text_values`` over the texts containing each word."""
        return np.bincount(self.words, text_values.take(self.texts), self.shape[1])


def find_interaction_direction(
    incidence: Incidence, residuals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return word loadings whose products explain ``residuals`` (label minus probability), or zeros if none do."""
    loadings = np.zeros(incidence.shape[1])
    is_holdout = np.arange(len(residuals)) % _HOLDOUT_INTERVAL == 0
    # The variance floor prevents a single mislabelled text from appearing significant.
    variances = np.abs(residuals) * np.maximum(1 - np.abs(residuals), 0.5) + 1e-9
    if (np.square(residuals) / variances)[
        is_holdout
    ].sum() <= FACTOR_SIGNIFICANCE_THRESHOLD**2:
        return loadings
    frequency_ranks = np.argsort(
        -np.bincount(incidence.words, minlength=len(loadings)), kind="stable"
    ).argsort()
    vocab_size = _MIN_CANDIDATE_WORDS // 2
    while vocab_size < min(len(residuals), _MIN_CANDIDATE_WORDS * len(loadings)):
        vocab_size *= 2
        submatrix = incidence.only(frequency_ranks < vocab_size)
        direction = _sparse_leading_eigenvector(
            submatrix, (residuals - residuals.mean()) * ~is_holdout, rng
        )
        interactions = (
            np.square(submatrix.per_text(direction))
            - submatrix.per_text(np.square(direction))
        )[is_holdout]
        interactions -= np.average(interactions, weights=variances[is_holdout])
        if residuals[
            is_holdout
        ] @ interactions > FACTOR_SIGNIFICANCE_THRESHOLD * np.sqrt(
            variances[is_holdout] @ np.square(interactions)
        ):
            loadings[frequency_ranks < vocab_size] = direction / np.abs(direction).max()
            break
    return loadings


def _sparse_leading_eigenvector(
    incidence: Incidence, residuals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Compute the leading eigenvector, zeroing out words whose contribution is not statistically significant."""
    scale = incidence.per_word(np.ones(len(residuals))) ** -0.5
    # Longer texts contain more random pairs, so each pair in a short text gets more weight.
    lengths = incidence.per_text(scale**2)
    weights = 1 / (lengths + lengths.mean() / 8)
    weighted_residuals = weights * residuals

    def build_cooccurrence_operator(
        text_weights: np.ndarray, include_diagonal: bool
    ) -> LinearOperator:
        diagonal = (
            0 if include_diagonal else incidence.per_word(text_weights) * scale**2
        )
        return (
            lambda vector: scale
            * incidence.per_word(text_weights * incidence.per_text(scale * vector))
            - diagonal * vector
        )

    # Dampen words that are merely correlated, such as those of one language, to the level of the other words.
    initial_vector = rng.normal(size=len(scale))
    eigenvalues, topics = _leading_eigenpairs(
        build_cooccurrence_operator(weights, True),
        initial_vector,
        _NUM_TOPICS,
        _TOPIC_STEPS,
    )
    mean_eigenvalue = (weights * lengths).sum() / len(scale)
    damping = 1 - np.sqrt(mean_eigenvalue / np.maximum(eigenvalues, mean_eigenvalue))

    def dampen_topics(vector: np.ndarray) -> np.ndarray:
        return vector - np.einsum(
            "tw,t->w", topics, damping * np.einsum("tw,w->t", topics, vector)
        )

    residual_operator = build_cooccurrence_operator(weighted_residuals, False)
    _, [direction] = _leading_eigenpairs(
        lambda vector: dampen_topics(residual_operator(dampen_topics(vector))),
        initial_vector,
        1,
        _DIRECTION_STEPS,
    )
    for _ in range(_SPARSIFICATION_STEPS):
        direction = dampen_topics(direction) / (np.abs(direction).max() + 1e-30)
        noise_std = (
            scale
            * np.sqrt(
                incidence.per_word(
                    np.square(
                        weighted_residuals * incidence.per_text(scale * direction)
                    )
                )
            )
            + 1e-30
        )
        direction = dampen_topics(residual_operator(direction))
        significance = np.abs(direction) / noise_std / WORD_SIGNIFICANCE_THRESHOLD
        direction *= np.minimum(significance, 1) ** 2
    return scale * direction * (significance > 1)


def _leading_eigenpairs(
    operator: LinearOperator, initial_vector: np.ndarray, k: int, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric operator's k largest eigenvalues and their eigenvectors (as rows) by the Lanczos method."""
    basis = np.zeros((num_steps, len(initial_vector)))
    projected = np.zeros((num_steps, num_steps))
    vector = initial_vector
    for step in range(min(num_steps, len(initial_vector))):
        norm = np.sqrt(np.square(vector).sum())
        basis[step] = vector / norm if norm > 1e-9 else 0
        vector = operator(basis[step])
        projected[step] = np.einsum("sw,w->s", basis, vector)
        # Orthogonalize twice, since one pass isn't enough to keep the basis orthogonal in floating point.
        for _ in range(2):
            vector = vector - np.einsum(
                "sw,s->w", basis, np.einsum("sw,w->s", basis, vector)
            )
    eigenvalues, eigenvectors = np.linalg.eigh(projected)
    return eigenvalues[-k:], np.einsum("sw,sc->cw", basis, eigenvectors[:, -k:])
