"""Prefix sums and split points over a global ordering, without a single-partition sort."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.scratch import materialize

# Each pass of the split point search counts ids in at most 2^15 histogram bins.
_HISTOGRAM_BITS = 15


class _Bin(NamedTuple):
    value: int
    first_id: int
    last_id: int
    rows: int


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Column, output_column: str, weight: str = "1"
) -> DataFrame:
    """Add ``output_column`` with the sum of ``weight`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned and materialized, which fixes the sampled partition bounds. Each
    partition is then summed independently and offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"CAST({weight} AS bigint) AS _weight",
        )
    )
    partition_totals = dict(partitioned_df.groupBy("_range").sum("_weight").collect())
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = offset + F.sum("_weight").over(running_window) - F.col("_weight")
    return partitioned_df.withColumn(output_column, prefix_sum).drop(
        "_range", "_weight"
    )


def pair_consecutive_values(df: DataFrame, column: str) -> DataFrame:
    """Pair each distinct value (``later``) with the one before it (``earlier``).

    Intended for dates or snapshot times, whose cardinality stays low regardless of table size.
    """
    values_df = (
        df.select(column)
        .distinct()
        .agg(F.sort_array(F.collect_list(column)).alias("ordered"))
    )
    pairs_expr = "transform(ordered, (value, i) -> named_struct('earlier', get(ordered, i - 1), 'later', value))"
    return values_df.selectExpr(f"inline({pairs_expr})").filter("earlier IS NOT NULL")


def in_older_half(df: DataFrame, date_column: str, id_column: str) -> Column:
    """Return a predicate matching exactly the first floor(n/2) rows, ordered by date and then unique integer id.

    Neither column may be null. The split point is found with histograms instead of a sort: first by
    day, then by id range within the day that contains it. Each pass collects one row per bin.
    """
    day_bins = _collect_histogram(df, f"unix_date({date_column})", id_column)
    position = sum(day.rows for day in day_bins) // 2
    if position == 0:
        return F.lit(False)
    split_bin, position = _find_bin(day_bins, position)
    split_date = f"date_from_unix_date({split_bin.value})"
    while split_bin.first_id < split_bin.last_id:
        fits_histogram = split_bin.rows.bit_length() <= _HISTOGRAM_BITS
        shift = (
            0
            if fits_histogram
            else max(
                (split_bin.last_id - split_bin.first_id).bit_length() - _HISTOGRAM_BITS,
                0,
            )
        )
        bin_df = df.filter(
            f"{date_column} = {split_date} AND {id_column} BETWEEN {split_bin.first_id} AND {split_bin.last_id}"
        )
        split_bin, position = _find_bin(
            _collect_histogram(bin_df, f"shiftright({id_column}, {shift})", id_column),
            position,
        )
    return F.expr(
        f"{date_column} < {split_date} OR {date_column} = {split_date} AND {id_column} <= {split_bin.last_id}"
    )


def _collect_histogram(df: DataFrame, bin_expr: str, id_column: str) -> list[_Bin]:
    bins = (
        df.groupBy(F.expr(bin_expr))
        .agg(F.min(id_column), F.max(id_column), F.count("*"))
        .toArrow()
    )
    return sorted(map(_Bin, *(column.to_pylist() for column in bins.columns)))


def _find_bin(bins: list[_Bin], position: int) -> tuple[_Bin, int]:
    """Return the bin containing the row at ``position``, and that row's position within the bin."""
    for candidate in bins:
        if position <= candidate.rows:
            return candidate, position
        position -= candidate.rows
    raise RuntimeError("The table changed while its halfway point was being located")
