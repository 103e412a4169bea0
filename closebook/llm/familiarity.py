"""Out-of-distribution detection: check that a text is in a trained language, not just closest to it.

A text's familiarity is the mean log-frequency of its subwords in a language. Calibration derives two reference
scores from real text: a low quantile of the language's own leave-one-out scores, and the score of the nearest
other trained language, as a proxy for an unseen one. The probability is 0.5 midway between them.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Quantile of a language's own scores used as its inlier reference, and the outlier probability at that score.
OUTLIER_PRIOR = 0.01
# Maximum number of sampled texts per language used for subword counts.
MAX_COUNTED_TEXTS = 400

# Additive smoothing: an unseen subword gets this fraction of the uniform frequency.
_FREQUENCY_SMOOTHING = 0.1
# Pseudo-count of subwords at the inlier score, since a few words are too little evidence to reject a text.
_TRUSTED_SUBWORDS = 32


@dataclass(frozen=True)
class Familiarity:
    """Each subword's contribution to the log-odds that a text is in a language, by language and hash bucket."""

    log_odds: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[Sequence[bytes]],
        tokenize: Callable[[bytes], Iterable[np.ndarray]],
        num_buckets: int,
    ) -> "Familiarity":
        """Calibrate on each language's texts. A language indistinguishable from the others rejects nothing."""
        bags = [
            [_count_subwords(tokenize(text)) for text in lang_texts[:MAX_COUNTED_TEXTS]]
            for lang_texts in texts
        ]
        log_odds = np.full(
            (len(texts), num_buckets), _inlier_prior_log_odds(), np.float32
        )
        for language, lang_bags in enumerate(bags):
            counts = np.bincount(*map(np.concatenate, zip(*lang_bags)), num_buckets)
            log_freqs, total = (
                _log_frequencies(counts, counts.sum(), num_buckets),
                counts.sum(),
            )
            loo_scores = [
                _weighted_mean(
                    _log_frequencies(counts[ids] - n, total - n.sum(), num_buckets), n
                )
                for ids, n in lang_bags
            ]
            other_scores = (
                np.median([_weighted_mean(log_freqs[ids], n) for ids, n in other])
                for other in bags
                if other is not lang_bags
            )
            inlier_score = np.quantile(loo_scores, OUTLIER_PRIOR)
            outlier_score = max(other_scores, default=log_freqs.mean())
            if inlier_score > outlier_score:
                log_odds[language] *= (2 * log_freqs - inlier_score - outlier_score) / (
                    inlier_score - outlier_score
                )
        return cls(log_odds)

    def chance(self, language: int, subword_blocks: Iterable[np.ndarray]) -> float:
        """Return the probability that a text is in ``language`` rather than in an unseen language."""
        total = _TRUSTED_SUBWORDS * _inlier_prior_log_odds()
        count = _TRUSTED_SUBWORDS
        for block in subword_blocks:
            total = total + float(self.log_odds[language].take(block).sum())
            count = count + len(block)
        return float(1 + np.tanh(total / count / 2)) / 2


def _inlier_prior_log_odds() -> float:
    return float(np.log((1 - OUTLIER_PRIOR) / OUTLIER_PRIOR))


def _count_subwords(
    subword_blocks: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct subwords and their counts."""
    subwords, counts = map(
        np.concatenate,
        zip(*(np.unique(block, return_counts=True) for block in subword_blocks)),
    )
    distinct, inverse = np.unique(subwords, return_inverse=True)
    return distinct, np.bincount(inverse, counts)


def _log_frequencies(counts: np.ndarray, total: float, num_buckets: int) -> np.ndarray:
    return np.log(counts * num_buckets / max(total, 1) + _FREQUENCY_SMOOTHING)


def _weighted_mean(values: np.ndarray, counts: np.ndarray) -> float:
    return (values * counts).sum() / counts.sum()
