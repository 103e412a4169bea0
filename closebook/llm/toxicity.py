"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text contributes
the dot product of their vectors. This lets the model learn interactions, such as an insult and a
group's name being more toxic together than separately.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import blocks, map_arrow_values
from closebook.llm.columns import to_utf8_bytes
from closebook.llm.factorization import Machine, TermMatrix
from closebook.llm.samples import SampleLimits, draw_sample, text_sample_key

THRESHOLD = 0.5
TRAINING_STEPS = 1000

NUM_FACTORS = 8
# Byte prefixes of a word serve as language-independent stems.
STEM_BYTES = range(3, 9)

_WORD = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Feature values indexed by the number of distinct words that share a term, capped at 255.
_TERM_VALUES = np.log2(1 + np.arange(256, dtype=np.float32))


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its sorted term hashes. Omitted terms have parameters of exactly zero."""

    terms: np.ndarray
    machine: Machine

    @classmethod
    def fit(
        cls,
        sample: Sequence[tuple[bool, bytes]],
        num_factors: int = NUM_FACTORS,
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on all terms in the (is_toxic, text) pairs. If the sample is empty, every text scores 0."""
        if not sample:
            return cls(
                np.zeros(0, np.uint32),
                Machine(-np.inf, np.zeros(0), np.zeros((0, num_factors))),
            )
        shuffled = [
            sample[index]
            for index in np.random.default_rng(seed).permutation(len(sample))
        ]
        matrix, terms = TermMatrix.of([hash_terms(text) for _, text in shuffled])
        labels = np.array([label for label, _ in shuffled], np.float32)
        machine, active_terms = Machine.fit(
            matrix, labels, terms % 2 == 1, num_factors, steps, seed
        )
        return cls(terms[active_terms], machine)

    def score(self, text: bytes) -> float:
        """Score the full text from 0 to 1, where higher means more likely to be toxic."""
        hashes, values = hash_terms(text)
        indices = self.terms.searchsorted(hashes)
        in_vocabulary = indices < self.terms.searchsorted(hashes, "right")
        return float(
            self.machine.only(indices[in_vocabulary]).chances(
                values[in_vocabulary].astype(float)
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    num_factors: int = NUM_FACTORS,
) -> ToxicityModel:
    """Fit a model on a sample, bounded by ``limits``, of the documents labelled 0 or 1 in ``labels``.

    Null labels and labels with a null or unmatched id are ignored. A text with conflicting labels
    counts once per class. Labels are joined to text hashes only, which avoids shuffling the text.
    """
    sample_keys = docs.select(F.col(id_col).alias("id"), text_sample_key(text_col))
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("label")
    )
    labelled_keys = sample_keys.distinct().join(doc_labels.distinct(), "id")
    return ToxicityModel.fit(
        draw_sample(docs, text_col, labelled_keys, limits), num_factors
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, computed independently on each full text, and ``predicted`` (1 if ``score >= threshold``).

    Each word counts once regardless of frequency or position, so a long text doesn't dilute an
    insult. Stems are weighted by the log count of distinct words that share them: a single match
    may be a false positive, but several rarely are. Model size is bounded by the training sample,
    and scoring requires no shuffle.

    Null or empty text has no terms and gets the model's base score. Duplicate rows are each scored,
    empty input returns no rows, and existing columns with the output names are overwritten.
    """
    scored = docs.withColumn(
        "score", map_arrow_values(model.score, to_utf8_bytes(text_col), "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def hash_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit hashes of lowercased words (odd) and stems (even), and their feature values."""
    words = set()
    for block in blocks(text):
        deduplicated_text = " ".join(set(block.decode().lower().split()))
        words.update(" ".join(_WORD.findall(deduplicated_text)).encode().split())
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    prefixes = np.fromiter(words, "S8", len(words)).view("<u8")
    stems = np.concatenate(
        [
            prefixes[lengths >= length] & np.uint64(256**length - 1)
            for length in STEM_BYTES
        ]
    )
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    all_hashes = np.concatenate(
        [word_hashes | 1, stems * _HASH_MULTIPLIER >> 33 << 1], dtype=np.uint32
    )
    hashes, counts = np.unique(all_hashes, return_counts=True)
    return hashes, _TERM_VALUES.take(counts, mode="clip")
