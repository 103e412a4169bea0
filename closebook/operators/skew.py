"""Data skew utilities: salted joins for hot keys and repartitioning of small inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.scratch import materialize_measured

# A key with more rows than this is split into salt buckets of about this size.
HOT_KEY_ROWS = 250_000
# Caps on the broadcast list of hot keys and on lookup row replication. Neither affects the result.
# A key that is left off the list holds less than a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
# Limits the broadcast to tens of megabytes.
MAX_PREFILTER_KEYS = 1_000_000
# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 500

# Sampling this many rows per salt estimates a key's row count to within about 10%.
_SAMPLES_PER_SALT = 100
# Approximate size of a narrow row in Parquet.
_BYTES_PER_ROW = 16
# Spark's minimum file split size. A smaller input is read by a single task.
_MIN_SPLIT_BYTES = 4 << 20
_REPARTITION_BYTES_PER_TASK = 128 << 10
# Approximate Parquet row group size. A row group can't be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(
    rows: DataFrame, bytes_per_task: int = _REPARTITION_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs aren't shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(cores, size_bytes // bytes_per_task)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else rows
    )


def repartition_if_few_row_groups(
    df: DataFrame, bytes_per_task: int = _REPARTITION_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a Parquet table only if it has so few row groups that most cores would be idle."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    has_few_groups = num_partitions > 2 * (
        size_bytes // _ROW_GROUP_BYTES
    ) and num_partitions > 2 * len(df.inputFiles())
    return df.repartition(num_partitions) if has_few_groups else df


def prefilter(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Use a broadcast semi join to drop rows that a later join to ``keys_df`` would drop, avoiding a shuffle.

    If ``key_count`` is too large to broadcast, all rows are kept and the later join does the filtering.
    """
    if key_count > MAX_PREFILTER_KEYS:
        return rows
    return rows.join(F.broadcast(keys_df), keys_df.columns, "semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    row_count: int | None = None,
    unfiltered: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``rows.join(lookup, keys, how)``, salting hot keys to handle skew in ``rows``.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
    which rules out joins to an aggregate, and never splits a full outer join. This function first
    runs one job to detect hot keys, including the null key. Their rows are distributed across several
    salts and their lookup rows are replicated for each salt. With no hot keys, a regular join is used.
    Detection is skipped when ``row_count`` is given and is too small for any key to be hot.

    If ``rows`` is the output of an expensive filter, an inner or left join can detect hot keys in the
    ``unfiltered`` table instead, so that the filter runs only once.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"how must be inner, left, right or full, got {how!r}")
    if unfiltered is not None and how not in ("inner", "left"):
        raise ValueError(f"A {how} join must look for hot keys in its own rows")
    is_small = row_count is not None and row_count <= hot_key_rows
    salts = (
        None
        if is_small
        else _estimate_hot_key_salts(
            rows if unfiltered is None else unfiltered, keys, hot_key_rows
        )
    )
    if salts is None:
        return rows.join(lookup, list(keys), how)

    def with_salt_counts(df: DataFrame, equality_op: str) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"{key} {equality_op} _key.{key}" for key in keys)
        )
        return df.join(F.broadcast(salts), join_condition, "left").drop("_key")

    # The partition id spreads duplicate rows across salts and, unlike a random number, is stable across task retries.
    row_hash = F.hash(*rows.columns, F.spark_partition_id())
    salted = with_salt_counts(rows, "<=>").select(
        *rows.columns,
        F.coalesce(F.pmod(row_hash, "_salts"), F.lit(0)).alias("_salt"),
        F.lit(True).alias("_dealt"),
    )
    replicated = with_salt_counts(lookup, "=").selectExpr(
        "*", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    # A hot key always has rows, so drop its unmatched replicas: they aren't truly unmatched lookup rows.
    joined = salted.join(replicated, [*keys, "_salt"], how).filter(
        "_dealt OR _salts IS NULL"
    )
    return joined.drop("_salt", "_salts", "_dealt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the same result as ``left.join(right, key)`` for two materialized tables, handling skew on both sides.

    Each key's row pairs are counted and split into a grid of tiles. There is one partition per tile's
    worth of pairs, so expensive downstream work is also balanced without another shuffle.
    """
    tagged_keys = left.selectExpr(key, "true AS on_left").union(
        right.selectExpr(key, "false")
    )
    counts = tagged_keys.groupBy(key).agg(
        F.expr("count_if(on_left) AS _left"), F.expr("count_if(NOT on_left) AS _right")
    )
    counts, metrics = materialize_measured(
        counts.dropna().filter("_left > 0 AND _right > 0"),
        pairs="coalesce(sum(double(_left) * _right), 0)",
    )
    num_partitions = max(
        get_shuffle_partitions(left.sparkSession), int(metrics["pairs"] // tile_rows**2)
    )
    tile_keys = [key, "_left_strip", "_right_strip"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = salted_join(rows, counts, [key]).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), ceil({side} / {tile_rows})) AS {side}_strip",
            f"explode(sequence(0, ceil({other_side} / {tile_rows}) - 1)) AS {other_side}_strip",
        )
        return tiled.repartition(num_partitions, *tile_keys).hint("merge")

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left"), tile_keys)
        .drop(*tile_keys[1:])
    )


def _estimate_hot_key_salts(
    rows: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> DataFrame | None:
    """Return (_key, _salts) per hot key, or None if no key is hot. Estimates affect performance, never the result."""
    # On an input this small, detecting skew would cost more than processing the hottest key.
    if estimate_size_bytes(rows) < _BYTES_PER_ROW * hot_key_rows:
        return None
    samples_per_salt = min(hot_key_rows, _SAMPLES_PER_SALT)
    sampled = rows.select(F.struct(*keys).alias("_key")).sample(
        samples_per_salt / hot_key_rows, seed=0
    )
    hot_keys = (
        sampled.groupBy("_key")
        .count()
        .filter(f"count > {samples_per_salt}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    salts, metrics = materialize_measured(
        hot_keys.selectExpr(
            "_key",
            f"int(least(ceil(count / {samples_per_salt}), {MAX_SALTS})) AS _salts",
        ),
        hot="count(*)",
    )
    return salts if metrics["hot"] else None
