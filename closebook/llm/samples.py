"""Bounded, reproducible samples of labelled texts for training classifiers."""

from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import to_utf8_bytes
from closebook.operators.skew import salted_join
from closebook.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a sample's text count and total size in bytes."""

    texts: int = 10_000
    total_bytes: int = 32 << 20


def text_sample_key(text_col: str) -> Column:
    """Build a (hash, size) key that represents a text during sampling, to avoid shuffling the text itself."""
    text = to_utf8_bytes(text_col)
    return F.struct(
        F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size")
    ).alias("tag")


def draw_sample(
    docs: DataFrame, text_col: str, labelled_keys: DataFrame, limits: SampleLimits
) -> list[tuple[Any, bytes]]:
    """Sample ``labelled_keys`` (label, tag) and return (label, full text) pairs, looking up the texts in ``docs``.

    The sample is stratified equally across labels, subject to available texts, and texts are deduplicated,
    so neither a majority label nor a large duplicate group dominates. The sample and its order depend
    only on the labels and texts, never on ids or partitioning. Null labels are excluded.
    """
    candidates = materialize(
        labelled_keys.filter("label IS NOT NULL").select("label", "tag.*").distinct()
    )
    with_counts = salted_join(
        candidates, materialize(candidates.groupBy("label").count()), ["label"]
    )
    approx_rank_in_label = (F.col("hash") / 2.0**64 + 0.5) * F.col("count")
    sample, remaining_bytes = [], limits.total_bytes
    for row in (
        with_counts.orderBy(approx_rank_in_label, "hash", "label")
        .limit(limits.texts)
        .collect()
    ):
        if row.size <= remaining_bytes:
            sample.append((row.label, row.hash))
            remaining_bytes -= row.size

    sampled_hashes = docs.sparkSession.createDataFrame(
        pa.table({"hash": pa.array([key for _, key in sample], pa.int64())})
    )
    texts = docs.select(
        text_sample_key(text_col)["hash"].alias("hash"),
        to_utf8_bytes(text_col).alias("text"),
    )
    text_by_hash = dict(
        texts.join(F.broadcast(sampled_hashes), "hash", "semi").distinct().collect()
    )
    return [(label, bytes(text_by_hash[key])) for label, key in sample]
