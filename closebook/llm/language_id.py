"""Language identification with averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import CHAR_BOUNDARY, BLOCK_BYTES, blocks, map_arrow_values
from closebook.llm.columns import to_utf8_bytes, with_struct_fields
from closebook.llm.familiarity import Familiarity
from closebook.llm.samples import SampleLimits, draw_sample, text_sample_key

UNDETERMINED = "und"
MIN_SCORE = 0.5
TRAINING_STEPS = 20_000

BUCKET_BITS = 17
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EMBEDDING_LEARNING_RATE = 8.0
_SOFTMAX_LEARNING_RATE = 0.02
_SNIPPET_CHARACTERS = (8, 512)
_CALIBRATION_INTERVAL = 8
# Confidence grows with the number of subwords and saturates at this count.
_ENOUGH_SUBWORDS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings and a softmax over ``languages`` plus a final class for unknown languages.

    Averaging discards the text length, so the logits are scaled by ``sharpness`` times the normalized
    subword count to the power ``length_power``. Both are fitted during calibration. A softmax only
    ranks known classes, so its output is multiplied by the probability that the text is in-distribution.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    familiarity: Familiarity
    sharpness: float = 1.0
    length_power: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: Sequence[tuple[str, bytes]],
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on seven eighths of each language's (language, text) pairs, and calibrate on the rest."""
        sample = [(language, text) for language, text in sample if _has_letter(text)]
        languages = tuple(sorted({language for language, _ in sample}))
        training, calibration = [], []
        for language in languages:
            texts = [text for label, text in sample if label == language]
            calibration.append(
                texts[_CALIBRATION_INTERVAL - 1 :: _CALIBRATION_INTERVAL] or texts
            )
            training.append(
                [text for i, text in enumerate(texts, 1) if i % _CALIBRATION_INTERVAL]
            )
        rng = np.random.default_rng(seed)
        weights = rng.normal(
            0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages) + 1)
        ).astype(np.float32)
        embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
        familiarity = Familiarity.fit(
            training, _hash_subwords_by_block, 1 << BUCKET_BITS
        )
        model = cls(
            languages,
            embeddings,
            weights,
            np.zeros(len(languages) + 1, np.float32),
            familiarity,
        )
        if not languages:
            return model
        model._descend(training, min(steps, 200 * len(sample)), rng)
        return model._calibrated(calibration, rng)

    def predict(
        self, text: bytes, min_score: float = MIN_SCORE
    ) -> tuple[str, float, bool]:
        """Return the most likely language of the full text, its calibrated probability and a rejection flag."""
        if not _has_letter(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        cached_blocks = (
            list(_hash_subwords_by_block(text)) if len(text) <= BLOCK_BYTES else None
        )
        probs = self._chances(
            *self._logits(cached_blocks or _hash_subwords_by_block(text))
        )[:-1]
        best = probs.argmax()
        score = float(probs[best]) * self.familiarity.chance(
            best, cached_blocks or _hash_subwords_by_block(text)
        )
        return self.languages[best], score, score < min_score

    def _logits(self, subword_blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, int]:
        total, count = np.zeros(DIMENSIONS), 0
        for subwords in subword_blocks:
            total += np.ones(len(subwords), np.float32) @ self.embeddings.take(
                subwords, axis=0
            )
            count += len(subwords)
        return total / max(count, 1) @ self.weights + self.bias, count

    def _chances(self, logits: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        return _softmax(
            logits
            * self.sharpness
            * np.minimum(counts / _ENOUGH_SUBWORDS, 1) ** self.length_power
        )

    def _descend(
        self, texts: list[list[bytes]], steps: int, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy with SGD, using one snippet per step and linear learning rate decay."""
        for step in range(steps):
            label = step % (len(texts) + 1)
            buckets, counts = np.unique(
                _sample_snippet(texts, label, rng), return_counts=True
            )
            frequencies = (counts / counts.sum()).astype(np.float32)
            mean_embedding = frequencies @ self.embeddings[buckets]
            error = _softmax(mean_embedding @ self.weights + self.bias)
            error[label] -= 1
            error *= 1 - step / steps
            self.embeddings[buckets] -= np.outer(
                frequencies, _EMBEDDING_LEARNING_RATE * self.weights @ error
            )
            self.weights[:] -= _SOFTMAX_LEARNING_RATE * np.outer(mean_embedding, error)
            self.bias[:] -= _SOFTMAX_LEARNING_RATE * error

    def _calibrated(
        self, texts: list[list[bytes]], rng: np.random.Generator
    ) -> "LanguageModel":
        """Return a copy whose scaling minimizes cross-entropy against Platt's targets on held-out snippets and texts."""
        num_classes = len(texts) + 1
        examples = [
            (label, _hash_subwords_by_block(text))
            for label, lang_texts in enumerate(texts)
            for text in lang_texts
        ]
        examples += [
            (label, [_sample_snippet(texts, label, rng)])
            for label in np.arange(len(examples)) % num_classes
        ]
        labels, logits, counts = map(
            np.array,
            zip(
                *(
                    (label, *self._logits(subword_blocks))
                    for label, subword_blocks in examples
                )
            ),
        )
        targets = (len(examples) * np.eye(num_classes)[labels] + 1) / (
            len(examples) + num_classes
        )

        def cross_entropy(model: LanguageModel) -> float:
            return -(
                targets * np.log(model._chances(logits, counts[:, None]) + 1e-300)
            ).sum()

        grid = product(np.geomspace(0.25, 16, 25), np.linspace(0, 0.6, 7))
        return min(
            (
                replace(self, sharpness=scale, length_power=power)
                for scale, power in grid
            ),
            key=cross_entropy,
        )


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    limits: SampleLimits = SampleLimits(),
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Fit a model on a sample, bounded by ``limits``, of the labelled documents that contain a letter."""
    labelled = docs.select(
        F.col(label_col).cast("string").alias("label"), text_sample_key(text_col)
    )
    return LanguageModel.fit(draw_sample(docs, text_col, labelled, limits), steps)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document, based only on its full text.

    ``lang_pred`` is the most likely trained language and ``score`` is its calibrated probability. A
    document scoring below ``min_score`` is rejected: it is too short to classify, or matches no trained
    language. The model has a fixed size and no shuffle is needed.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. A model with
    no trained languages labels all other texts ``und`` too, but does not reject them. Ties are broken
    by language name. Duplicate rows are scored independently, empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(text_col, model, min_score))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return docs.filter(~_predict_language(text_col, model, min_score)["rejected"])


def _predict_language(text_col: str, model: LanguageModel, min_score: float) -> Column:
    return_type = "lang_pred string, score double, rejected boolean"
    return map_arrow_values(
        lambda text: model.predict(text, min_score),
        to_utf8_bytes(text_col),
        return_type,
    )


def _has_letter(text: bytes) -> bool:
    return any(
        any(map(str.isalpha, block.decode())) for block in blocks(text, CHAR_BOUNDARY)
    )


def _hash_subwords(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram within a word, counting word boundaries as characters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (code_points - np.uint32(ord("a")) < 26)
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    hashes = code_points * _HASH_MULTIPLIER
    subword_hashes = [hashes[in_word]]
    is_subword = in_word[:-1] | in_word[1:]
    for length in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        subword_hashes.append(hashes[is_subword])
        is_subword = (is_subword & in_word[length - 1 :])[:-1]
    return np.concatenate(subword_hashes) >> 32 - BUCKET_BITS


def _hash_subwords_by_block(text: bytes) -> Iterator[np.ndarray]:
    return (_hash_subwords(block.decode()) for block in blocks(text, CHAR_BOUNDARY))


def _sample_snippet(
    texts: list[list[bytes]], label: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the subwords of a random snippet for ``label``, or noise simulating an unseen script for the last class."""
    length = int(np.exp(rng.uniform(*np.log(_SNIPPET_CHARACTERS))))
    if label == len(texts):
        return rng.integers(1 << BUCKET_BITS, size=length * (MAX_SUBWORD_LENGTH - 1))
    text = texts[label][rng.integers(len(texts[label]))]
    start = text.rfind(b" ", 0, rng.integers(max(1, len(text) - length))) + 1
    return _hash_subwords(
        text[start : start + 4 * length].decode(errors="ignore")[:length]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
