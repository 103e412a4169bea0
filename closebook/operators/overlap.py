"""An exact set similarity join for token sets that nearly contain each other, using prefix filtering.

Tokens follow one global order, rarest first. If at most ``slack`` of a set's tokens may be missing
from its match, their first common token is among its first ``slack + 1``. Each row is therefore
replicated to that many buckets, and the bucket is the join key (Chaudhuri, Ganti and Kaushik,
2006). A skewed bucket is split by the second common token, then the third, for as long as that
reduces work. Buckets that remain oversized are tiled across tasks. No matching pair is dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.reshape import union_all
from closebook.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class BucketBalancingConfig:
    """Thresholds for splitting and tiling skewed buckets. They affect performance but not the result."""

    # Below this many pairs, prefiltering them is faster than counting or splitting their buckets.
    from_pairs: float = 1e9
    # Shuffling one extra row costs about as much as prefiltering this many pairs inside the join.
    pairs_per_row: float = 250
    # Approximate number of rows from each side in a tile.
    tile_rows: int = 20_000


def overlap_join(
    df: DataFrame, prefilter: Column, balancing: BucketBalancingConfig | None = None
) -> DataFrame:
    """Return the pairs of left and right rows where each has at most ``slack`` tokens missing from the other.

    ``df`` is read several times, so it should be materialized. It must have a unique ``id``,
    ``on_left``, an initial ``bucket`` shared by matching rows, ``tokens`` as ascending non-negative
    integers, and ``slack``. Every column is returned as ``left_<name>`` and ``right_<name>``.

    ``prefilter`` is an extra predicate on the prefixed columns. It runs inside the join, so rows that
    merely share a bucket are never emitted. It should be cheap and read only numeric columns.
    """

    def select_side(source_df: DataFrame, side: str) -> DataFrame:
        side_df = source_df.filter("on_left" if side == "left" else "NOT on_left")
        return side_df.toDF(*(f"{side}_{column}" for column in source_df.columns))

    # Append the sentinel token -1 to every set, so that sets allowed to share no other token still join.
    bucketed_df = _split_buckets(
        df.withColumns(
            {"tokens": F.expr("concat(tokens, array(-1))"), "skips": F.col("slack")}
        )
    )
    if balancing:
        bucketed_df = _balance_buckets(bucketed_df, balancing)
    # Force a sort-merge join: size estimates ignore replication across buckets and could trigger a broadcast.
    joined_df = select_side(bucketed_df, "left").join(
        select_side(bucketed_df, "right").hint("merge"),
        F.expr("left_bucket = right_bucket") & prefilter,
    )
    ids_df = joined_df.select("left_id", "right_id")
    if not balancing:
        # Id pairs are small but expensive to process, so repartition to keep them from landing in a single task.
        ids_df = ids_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *ids_df.columns
        )
    pairs_df = (
        ids_df.distinct()
        .join(select_side(df, "left"), "left_id")
        .join(select_side(df, "right"), "right_id")
    )
    return pairs_df.filter(
        "size(array_except(left_tokens, right_tokens)) <= left_slack"
        " AND size(array_except(right_tokens, left_tokens)) <= right_slack"
    )


def _split_buckets(df: DataFrame) -> DataFrame:
    """Explode each row into one sub-bucket per candidate for its next common token."""
    exploded_df = df.drop("parent").selectExpr(
        "*", "posexplode(slice(tokens, 1, skips + 1)) AS (skipped, token)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (bucket, tokens, skips, skipped, token)",
        "bucket AS parent",
        "xxhash64(bucket, token) AS bucket",
        "slice(tokens, skipped + 2, size(tokens)) AS tokens",
        "skips - skipped AS skips",
    )


def _count_buckets(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("parent", "bucket")
        .agg(
            F.expr("count_if(on_left) AS lefts"),
            F.expr("count_if(NOT on_left) AS rights"),
            F.expr("sum(least(skips + 1, size(tokens))) AS rows_if_divided"),
        )
        .selectExpr("*", "double(lefts) * rights AS pairs")
        .filter("pairs > 0")
    )


def _balance_buckets(df: DataFrame, balancing: BucketBalancingConfig) -> DataFrame:
    """Split skewed buckets where a trial count shows that it reduces work, then tile those still oversized."""
    split_cost = f"{balancing.pairs_per_row} * rows_if_divided"
    is_skewed = f"rows_if_divided > 0 AND pairs > {split_cost}"
    is_oversized = f"greatest(lefts, rights) > {balancing.tile_rows}"
    metric_exprs = {
        "crowded_pairs": f"coalesce(sum(IF({is_skewed}, pairs, 0)), 0)",
        "oversized": f"count_if({is_oversized})",
    }
    counts_df, metrics = materialize_measured(_count_buckets(df), **metric_exprs)
    balanced_dfs = []
    while True:
        oversized_df = (
            materialize(
                counts_df.filter(is_oversized).select("bucket", "lefts", "rights")
            )
            if metrics["oversized"]
            else None
        )
        if metrics["crowded_pairs"] <= balancing.from_pairs:
            return union_all(
                [*balanced_dfs, _tile_buckets(df, oversized_df, balancing.tile_rows)]
            )
        skewed_df = materialize(
            counts_df.filter(is_skewed).select("bucket", "pairs", "rows_if_divided")
        )
        counts_df, metrics = materialize_measured(
            _count_buckets(_split_buckets(df.join(skewed_df, "bucket", "semi"))),
            **metric_exprs,
        )
        split_counts_df = counts_df.groupBy(F.col("parent").alias("bucket")).agg(
            F.expr("sum(pairs) AS pairs_if_divided")
        )
        should_split = f"coalesce(pairs_if_divided, 0) + {split_cost} < pairs"
        to_split_df = materialize(
            skewed_df.join(split_counts_df, "bucket", "left")
            .filter(should_split)
            .select("bucket")
        )
        balanced_dfs.append(
            _tile_buckets(
                df.join(to_split_df, "bucket", "anti"),
                oversized_df,
                balancing.tile_rows,
            )
        )
        df = _split_buckets(df.join(to_split_df, "bucket", "semi"))
        counts_df = counts_df.join(to_split_df.toDF("parent"), "parent", "semi")


def _tile_buckets(
    df: DataFrame, oversized_df: DataFrame | None, tile_rows: int
) -> DataFrame:
    """Salt oversized buckets into tiles: hash each row to one strip and replicate it across the other side's strips."""
    if oversized_df is None:
        return df
    own_strips, other_strips = (
        f"coalesce(ceil(IF({side}, lefts, rights) / {tile_rows}), 1)"
        for side in ("on_left", "NOT on_left")
    )
    salted_df = df.join(oversized_df, "bucket", "left").selectExpr(
        *df.columns,
        f"pmod(xxhash64(id), {own_strips}) AS own",
        f"explode(sequence(0, {other_strips} - 1)) AS other",
    )
    tile_key = F.expr(
        "IF(on_left, xxhash64(bucket, own, other), xxhash64(bucket, other, own))"
    )
    return salted_df.withColumn("bucket", tile_key).drop("own", "other")
