"""Synthetic text, small test DataFrames, and naive reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "de": "sch ein ich ung keit ver ge be zu ü ä ß tz ach lich heit".split(),
    "fr": "eau oi é è que ment eux aux elle ier tre ré ç ai ou vi".split(),
}
# Column names that the operators also use, plus two that need quoting.
COLLIDING_COLUMN_NAMES = "score count key place serial kept hash label rule ids spans part content decoded a.b `c`".split()


def generate_text(num_words: int, seed: int = 0, language: str = "en") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    structs = pa.array(
        [tuple(row) for row in rows], to_arrow_type(DataType.fromDDL(schema))
    )
    # Coalesce to force execution in tasks; otherwise the optimizer evaluates the local relation itself.
    return spark.createDataFrame(pa.Table.from_struct_array(structs), schema).coalesce(
        3
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(
    text: str | None, items: Iterable[tuple], span_words: int = 10
) -> tuple[set[int], set[str]]:
    """Return contaminated word positions and matching item ids by checking every n-gram at every offset."""
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(span_words, len(item))
        ngrams = (
            {tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)}
            if item
            else ()
        )
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return hit_positions, {str(item_id) for item_id in matched_ids - {None}}


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    shingles = (b" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_component_ids(
    fingerprints: Sequence[int], max_distance: int
) -> list[int]:
    """Return the lowest index in each unsigned fingerprint's connected component, using all-pairs Hamming distance."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_periodic_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return every periodic run as (start, length, period) by comparing the sequence with itself at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(words: Sequence, runs: Iterable[tuple[int, int, int]]) -> list:
    repeat_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in repeat_positions]


def expected_run_report(words: Sequence[bytes]) -> tuple:
    """Return a document's expected row in the periodic run report, without its id."""
    runs = brute_force_periodic_runs(words)
    most_repeated = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    run_stats = (
        (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
        if most_repeated
        else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *run_stats,
        sha256(serialized_runs),
        sha256(b" ".join(remove_repeats(words, runs)).decode()),
    )


def expected_trie_report(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Build the expected trie report by enumerating every prefix of each conversation's (role, text) turns."""
    ids_by_prefix = defaultdict(list, {(): []})
    child_counts = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts.update(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, words_saved = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            words_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode().split()) if prefix else 0
            )
    return [
        (
            min(ids, default=None),
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            words_saved[prefix],
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    ]
