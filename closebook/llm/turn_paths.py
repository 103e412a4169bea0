"""Conversations as paths of prefix keys, split into segments so that no task needs a whole conversation.

A prefix key is the XOR of the 128-bit hashes of each (depth, role, text) in the prefix. Unlike a chained
hash, it can be computed in parallel: a segment needs only the XOR totals of the preceding segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.scratch import materialize

ROOT_KEY = bytes(16)

_DIGEST_HALF_OFFSETS = {"high": 1, "low": 17}


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def with_depth(turns: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``depth``, the 1-based row number within each ``conv_id``, ordered by ``order_cols`` with nulls first.

    Rows are ranked within sorted range partitions, which tolerates skew in both conversation and turn number.
    """
    with_row_ids = materialize(
        turns.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_keys = "conv_id", *order_cols, "serial"
    ordered = with_row_ids.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    ranked = materialize(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
        )
    )
    # One row per conversation for each partition it spans.
    offsets = ranked.groupBy("conv_id", "part").agg(
        F.count("*").alias("turns"), F.max("at").alias("last_at")
    )
    offsets = offsets.withColumn(
        "last_depth", F.sum("turns").over(Window.partitionBy("conv_id").orderBy("part"))
    )
    return ranked.join(offsets, ["conv_id", "part"]).selectExpr(
        *turns.columns, "last_depth - (last_at - at) AS depth"
    )


def split_into_path_segments(
    turns: DataFrame, conversations: DataFrame, segment_size: int
) -> DataFrame:
    """Split ``conversations`` (conv_id) into segments of their ``turns`` (conv_id, depth, digest, tokens).

    Each segment has its starting ``depth``, the prefix ``keys`` for that depth and up to ``segment_size``
    further turns, and the ``tokens`` of each prefix's final turn. A conversation's last segment is the only
    one with fewer than ``segment_size`` turns.
    """
    turn_hash = F.sha2(
        F.concat(F.col("digest"), F.col("depth").cast("string").cast("binary")), 256
    )
    hashed = turns.withColumn("mark", turn_hash).select(
        "conv_id",
        F.expr(f"(depth - 1) DIV {segment_size}").alias("strand"),
        "depth",
        "tokens",
        *(
            F.conv(F.substring("mark", start, 16), 16, -10).cast("long").alias(half)
            for half, start in _DIGEST_HALF_OFFSETS.items()
        ),
    )
    totals = hashed.groupBy("conv_id", "strand").agg(
        F.count("*").alias("turns"), *map(_xor_aggregate, _DIGEST_HALF_OFFSETS)
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("strand")
    # Seed each segment with a row holding the cumulative XOR of all preceding segments.
    seed_rows = totals.filter(f"turns = {segment_size}").select(
        "conv_id",
        F.col("strand") + 1,
        (F.col("strand") + 1) * segment_size,
        F.lit(0),
        *(F.bit_xor(half).over(conversation_window) for half in _DIGEST_HALF_OFFSETS),
    )
    root_rows = conversations.select("conv_id", *[F.lit(0)] * 5)

    segment_window = Window.partitionBy("conv_id", "strand").orderBy("depth")
    key = F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.bit_xor(half).over(segment_window)), 16, "0")
                for half in _DIGEST_HALF_OFFSETS
            )
        )
    )
    steps = F.sort_array(F.collect_list(F.struct("depth", "key", "tokens"))).alias(
        "steps"
    )
    segments = (
        hashed.union(seed_rows)
        .union(root_rows)
        .withColumn("key", key)
        .groupBy("conv_id", "strand")
        .agg(steps)
    )
    return segments.selectExpr(
        "conv_id",
        "steps[0].depth AS depth",
        "steps.key AS keys",
        "steps.tokens AS tokens",
    )


def _xor_aggregate(half: str) -> Column:
    return F.bit_xor(half).alias(half)
