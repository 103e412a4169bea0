"""Approximate name matching that scales near-linearly, at the cost of missing a few weak matches.

All names are assigned blocking keys and sorted once. An unmatched name's candidates are its nearest master
names in sort order under each key, so the candidate count grows only logarithmically with the number of master
names, even in large clusters of similar names. A score above 86 arises in two cases, each with its own keys:

* The names are similar. The keys are MinHash bands, and neighbours share the longest band prefix, so the
  effective band length adapts to the local density (the LSH forest of Bawa, Condie and Ganesan, 2005).
* One name contains all or most of the other. The keys are the names' suffixes, and neighbours share the longest
  substring. A short master name would be displaced by longer names that extend it, but it can only match if it
  occurs verbatim, so it is found by an exact substring lookup.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.grams import ngram_set
from closebook.functions.minhash import minhash_bands
from closebook.operators.name_offers import (
    Scorer,
    format_matches,
    select_best_candidates,
    distinct_names,
    find_exact_matches,
    scored,
)
from closebook.operators.name_score import LONG_PARTIAL_LENGTH_RATIO
from closebook.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    repartition_if_small,
)
from closebook.scratch import materialize, materialize_measured

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches based on a single shared word score just below this threshold and are not searched for.
APPROX_MATCH_THRESHOLD = 86
LARGE_MASTER_THRESHOLD = 20_000

# Names shorter than this score below the threshold if even one of their characters is missing from the other name.
_MIN_FUZZY_LENGTH = 12
_KEY_LENGTH = 32
# A key's first byte is its band index, or 255 for a suffix key.
_MAX_BANDS = 255
# Typos produce the rarest bigrams, so cap the weight to keep them from dominating a name.
_MAX_WEIGHT = 3
_NAME_BYTES_PER_TASK = 24 << 10
# A task can sort this many keys in about 200 MB, which avoids spilling.
_KEYS_PER_TASK = 1_500_000

_Counts = Column | np.ndarray


@dataclass(frozen=True)
class LshForestConfig:
    """The number of MinHash ``bands`` per name and ``neighbours`` per key. Higher values improve recall.

    In larger datasets, more unrelated names sort between a name and its match. To compensate, each doubling of
    the master name count beyond ``LARGE_MASTER_THRESHOLD`` adds ``bands_per_doubling`` bands.
    """

    bands: int = 32
    bands_per_doubling: int = 14
    neighbours: int = 8

    def __post_init__(self) -> None:
        if self.bands < 1 or self.neighbours < 1 or self.neighbours % 4:
            raise ValueError(
                "A forest has at least one band, and its neighbours are a positive multiple of 4"
            )

    def bands_for(self, master_count: int) -> int:
        """Return the number of bands to use for ``master_count`` master names."""
        doublings = math.log2(max(master_count / LARGE_MASTER_THRESHOLD, 1))
        return min(self.bands + round(self.bands_per_doubling * doublings), _MAX_BANDS)


def quick_matches(
    wanted: DataFrame,
    master: DataFrame,
    threshold: float = APPROX_MATCH_THRESHOLD,
    forest: LshForestConfig = LshForestConfig(),
    scorer: Scorer | None = None,
) -> DataFrame:
    """Approximate ``best_matches``. A name's best match may be missed, but all returned scores are exact.

    Identical names always match. The result is independent of the input partitioning.
    """
    names, unmatched_count, master_count = distinct_names(wanted, master)
    if not unmatched_count * master_count:
        return find_exact_matches(names)
    best_candidates = select_best_candidates(
        scored(generate_candidates(names, forest), scorer), threshold
    )
    return find_exact_matches(names).union(materialize(format_matches(best_candidates)))


def generate_candidates(
    names: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Generate distinct (unmatched name, master name) candidate pairs from the output of ``distinct_names``."""
    mask = ngram_set(F.expr("concat(' ', name, ' ')"), F.lit(2), [])
    indexed_names = repartition_if_small(names, _NAME_BYTES_PER_TASK).withColumns(
        {"id": F.monotonically_increasing_id(), "mask": mask}
    )
    flattened = indexed_names.select(*names.columns, "id", "mask.low", "mask.high")
    indexed_names, metrics = materialize_measured(
        flattened,
        known="count(first_id)",
        names="count(*)",
        suffixes="coalesce(sum(length(name)), 0)",
    )
    num_bands = forest.bands_for(metrics["known"])
    key_count = num_bands * metrics["names"] + metrics["suffixes"]
    tasks = max(
        names.sparkSession.sparkContext.defaultParallelism,
        math.ceil(key_count / _KEYS_PER_TASK),
    )
    id_pairs = _pair_sorted_neighbours(
        _generate_blocking_keys(indexed_names, num_bands), forest.neighbours, tasks
    ).union(_find_short_substring_pairs(indexed_names))
    # Id pairs are small but expensive to process downstream, so their partitions must not be coalesced.
    distinct_pairs = id_pairs.repartition(
        get_shuffle_partitions(names.sparkSession), *id_pairs.columns
    ).distinct()
    join_sides = (
        indexed_names.toDF(*(f"{side}_{column}" for column in indexed_names.columns))
        for side in ("left", "right")
    )
    return distinct_pairs.join(next(join_sides), "left_id").join(
        next(join_sides), "right_id"
    )


def _generate_blocking_keys(indexed_names: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per name and blocking key. The first byte of a key identifies its type."""
    suffixes_expr = f"transform(sequence(1, length(name)), at -> concat(X'FF', binary(substr(name, at, {_KEY_LENGTH}))))"
    with_bands = indexed_names.withColumn(
        "bands",
        minhash_bands(
            "name",
            num_bands,
            _compute_bigram_weights(indexed_names.filter("NOT on_left")),
        ),
    )
    keys_expr = f"explode(concat(bands, {suffixes_expr})) AS key"
    return with_bands.selectExpr("id", "first_id", "on_left", "low", "high", keys_expr)


def _compute_bigram_weights(known: DataFrame) -> dict[str, float]:
    """Compute each bigram's IDF weight over the master names. ASCII has at most 16,384 bigrams to collect."""
    bigrams_expr = "transform(sequence(1, length(name) + 1), at -> substr(concat(' ', name, ' '), at, 2))"
    counts = dict(
        known.selectExpr(f"explode(array_union({bigrams_expr}, array('')))")
        .groupBy("col")
        .count()
        .collect()
    )
    return {
        bigram: min(math.log1p(counts[""] / count), _MAX_WEIGHT)
        for bigram, count in counts.items()
    }


def _pair_sorted_neighbours(
    keyed_names: DataFrame, num_neighbours: int, tasks: int
) -> DataFrame:
    """Pair each unmatched entry with the two nearest blocks of master entries, filtered by bigram overlap.

    The entries are shuffled once and never materialized. Only the few near a batch boundary need a join.
    """
    block_size = num_neighbours // 2
    sort_columns = ("key", "first_id", "id")
    sorted_entries = keyed_names.repartitionByRange(
        tasks, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    neighbours = materialize(
        _pair_within_window(sorted_entries, block_size + block_size // 2)
    )
    masters_per_partition = dict(
        neighbours.filter("NOT on_left")
        .groupBy("range")
        .agg(F.max("rank") + 1)
        .collect()
    )
    offsets = accumulate(
        (masters_per_partition.get(partition_id, 0) for partition_id in range(tasks)),
        initial=0,
    )
    ranked = neighbours.withColumn(
        "rank",
        F.expr(f"rank + array({', '.join(f'{offset}L' for offset in offsets)})[range]"),
    )

    def build_join_side(df: DataFrame, prefix: str, block_expr: str) -> DataFrame:
        return df.selectExpr(
            f"{block_expr} AS block",
            *(f"{column} AS {prefix}_{column}" for column in ("id", "low", "high")),
        )

    upper_block_expr = f"(rank + {block_size // 2}) DIV {block_size}"
    in_batch_pairs = ranked.filter(
        f"(rank + step) DIV {block_size} - {upper_block_expr} IN (-1, 0)"
    ).selectExpr("id AS left_id", "right_id")
    boundary_unmatched = build_join_side(
        ranked.filter("on_left AND step IS NULL"),
        "left",
        f"explode(array({upper_block_expr} - 1, {upper_block_expr}))",
    )
    boundary_masters = build_join_side(
        ranked.filter("NOT on_left"), "right", f"rank DIV {block_size}"
    )
    has_min_overlap = _has_min_bigram_overlap(
        _count_mask_bits("left_{0} & right_{0}"),
        _count_mask_bits("left_{0}"),
        _count_mask_bits("right_{0}"),
    )
    return in_batch_pairs.union(
        boundary_unmatched.join(boundary_masters, "block")
        .filter(has_min_overlap)
        .select("left_id", "right_id")
    )


def _pair_within_window(sorted_entries: DataFrame, radius: int) -> DataFrame:
    """Rank entries by the number of preceding master entries in their partition, and pair them within each batch.

    An unmatched entry yields a row for each master entry within ``radius`` that has enough bigram overlap, with its
    ``right_id`` and rank offset ``step``. Entries near a batch boundary also yield a row with both set to null.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rank_offset = 0
        for batch in batches:
            on_left, ids, *masks = (
                np.asarray(batch[column]) for column in ("on_left", "id", "low", "high")
            )
            masks = np.array(masks).view(np.uint64)
            master_indices = np.flatnonzero(~on_left)
            ranks = np.cumsum(~on_left) - ~on_left
            ranked = batch.append_column("rank", pa.array(rank_offset + ranks))
            rank_offset += len(master_indices)
            boundary_rows = ranked.filter(
                (ranks < radius) | (ranks >= len(master_indices) - radius)
            )
            nulls = pa.nulls(len(boundary_rows), pa.int64())
            yield boundary_rows.append_column("right_id", nulls).append_column(
                "step", nulls
            )

            left, steps = np.meshgrid(
                np.flatnonzero(on_left), np.arange(-radius, radius), indexing="ij"
            )
            in_bounds = (ranks[left] + steps >= 0) & (
                ranks[left] + steps < len(master_indices)
            )
            left, steps = left[in_bounds], steps[in_bounds]
            right = master_indices[ranks[left] + steps]
            left_masks = masks[:, left]
            right_masks = masks[:, right]
            has_min_overlap = _has_min_bigram_overlap(
                *np.bitwise_count(
                    [left_masks & right_masks, left_masks, right_masks]
                ).sum(axis=1, dtype=np.int64)
            )
            pairs = ranked.take(left[has_min_overlap]).append_column(
                "right_id", pa.array(ids[right[has_min_overlap]])
            )
            yield pairs.append_column("step", pa.array(steps[has_min_overlap]))

    entries = sorted_entries.selectExpr(
        "id", "on_left", "low", "high", "spark_partition_id() AS range"
    )
    return entries.mapInArrow(
        process_partition,
        f"{entries.schema.toDDL()}, rank bigint, right_id bigint, step bigint",
    )


def _has_min_bigram_overlap(
    shared_count: _Counts, left_count: _Counts, right_count: _Counts
) -> _Counts:
    """Check the overlap the threshold requires: over half of the shorter name's bigrams, excluding its first and last."""
    return (2 * shared_count >= left_count - 1) | (2 * shared_count >= right_count - 1)


def _find_short_substring_pairs(indexed_names: DataFrame) -> DataFrame:
    """Pair each unmatched name with the short master names it contains as substrings."""
    widths_expr = f"filter(sequence(1, {_MIN_FUZZY_LENGTH - 1}), n -> length(name) / n BETWEEN 1 AND {LONG_PARTIAL_LENGTH_RATIO})"
    substrings_expr = "transform(sequence(1, length(name) - width + 1), at -> substr(name, at, width))"
    unmatched = indexed_names.filter("on_left").selectExpr(
        "id", "name", f"explode({widths_expr}) AS width"
    )
    short_masters = indexed_names.filter(
        f"NOT on_left AND length(name) < {_MIN_FUZZY_LENGTH}"
    ).selectExpr("name", "id AS right_id")
    return salted_join(
        unmatched.selectExpr("id AS left_id", f"explode({substrings_expr}) AS name"),
        short_masters,
        ["name"],
    ).drop("name")


def _count_mask_bits(mask: str) -> Column:
    return F.expr(
        " + ".join(f"bit_count({mask.format(half)})" for half in ("low", "high"))
    )
