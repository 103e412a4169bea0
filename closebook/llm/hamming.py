"""Connect 64-bit fingerprints within a Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints at most ``d`` bits apart share a variant within half that distance of both. Each
fingerprint therefore emits its Hamming ball of half the radius (2,081 variants for ``d`` = 4), and
a shuffle on the variants co-locates the collisions.

Variants are bucketed by their low bits. These are flipped before the shuffle and the high bits after
it, so all of a fingerprint's variants in one bucket are shuffled as a single row. The bucket count
grows with the corpus. Buckets still skewed by near-duplicates are fully expanded before the shuffle and
partitioned by the whole variant, which bounds the distinct fingerprints per key by the size of a ball.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import constant
from closebook.operators.skew import salted_join, get_shuffle_partitions
from closebook.scratch import materialize_measured

# Beyond this distance a Hamming ball contains over half a million variants.
MAX_DISTANCE = 6
# Number of variants a task holds in memory at once, at about 50 bytes each.
MAX_VARIANTS_IN_MEMORY = 1 << 21

_MIN_BUCKET_BITS = 8
# Buckets over the memory limit are processed in passes. Those needing more passes than this are split.
_MAX_PASSES = 16
_VARIANTS_PER_TASK = 1 << 28
_SORT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASS_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_variants: int = MAX_VARIANTS_IN_MEMORY,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all ``fingerprint`` pairs within ``max_distance``.

    Each task deduplicates and verifies its candidate pairs and returns their spanning forest,
    so the number of edges for a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, got {max_distance}"
        )
    radius = (max_distance + 1) // 2
    distinct, metrics = materialize_measured(
        fingerprints.select("fingerprint").distinct(), fingerprints="count(*)"
    )
    num_variants = metrics["fingerprints"] * len(
        _hamming_ball_masks(range(64), radius)[radius]
    )
    bucket_bits = max(
        _MIN_BUCKET_BITS, (num_variants // MAX_VARIANTS_IN_MEMORY).bit_length()
    )
    high_bit_balls = _hamming_ball_masks(range(bucket_bits, 64), radius)
    # One row can expand to a whole ball, so size partitions by variant count, not by stored or shuffled bytes.
    num_partitions = max(
        get_shuffle_partitions(distinct.sparkSession),
        num_variants // _VARIANTS_PER_TASK,
    )

    seeds = distinct.selectExpr(
        "fingerprint", "fingerprint AS variant", f"{radius} AS flips_left"
    )
    seeds = _apply_flip_masks(
        seeds.repartition(num_partitions, "fingerprint"),
        _hamming_ball_masks(range(bucket_bits), radius),
    )
    seeds = seeds.withColumn(
        "bucket", F.col("variant").bitwiseAND((1 << bucket_bits) - 1)
    )
    seeds = _split_skewed_buckets(seeds, high_bit_balls, _MAX_PASSES * max_variants)

    def find_verified_edges(variants: np.ndarray, sources: np.ndarray) -> np.ndarray:
        pairs = _find_colliding_pairs(variants, sources)
        return _spanning_forest(
            pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_bucket(batches, high_bit_balls, max_variants // 2):
            forests = [
                find_verified_edges(*chunk)
                for chunk in _expand_in_passes(rows, high_bit_balls, max_variants)
            ]
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(forests)).view(np.int64)), ["a", "b"]
            )

    partitioned = seeds.select(
        "bucket", "fingerprint", "variant", "flips_left"
    ).repartition(num_partitions, "bucket")
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        find_partition_edges, "a long, b long"
    )


def _hamming_ball_masks(bits: range, radius: int) -> list[np.ndarray]:
    """Return, for each n from 0 to ``radius``, all masks that flip at most n of ``bits``."""
    spheres = [
        [sum(1 << bit for bit in flipped) for flipped in combinations(bits, n)]
        for n in range(radius + 1)
    ]
    return [
        np.array(sum(spheres[: n + 1], []), np.uint64).view(np.int64)
        for n in range(radius + 1)
    ]


def _apply_flip_masks(seeds: DataFrame, balls: list[np.ndarray]) -> DataFrame:
    masks = constant([ball.tolist() for ball in balls], "array<array<bigint>>")[
        F.col("flips_left")
    ]
    return seeds.withColumn("mask", F.explode(masks)).selectExpr(
        "fingerprint",
        "variant ^ mask AS variant",
        "flips_left - bit_count(mask) AS flips_left",
    )


def _split_skewed_buckets(
    seeds: DataFrame, high_bit_balls: list[np.ndarray], max_bucket_variants: int
) -> DataFrame:
    """Fully expand skewed buckets and assign each of their variants to its own bucket."""
    # A bucket's rows stay in memory across all passes, so each row is weighted at least _MAX_PASSES.
    row_load = F.lit([max(len(ball), _MAX_PASSES) for ball in high_bit_balls])[
        F.col("flips_left")
    ]
    bucket_loads = seeds.groupBy("bucket").agg(F.sum(row_load).alias("overload"))
    skewed_buckets, metrics = materialize_measured(
        bucket_loads.filter(F.col("overload") > max_bucket_variants), buckets="count(*)"
    )
    if not metrics["buckets"]:
        return seeds
    flagged = salted_join(seeds, skewed_buckets, ["bucket"], "left")
    expanded = _apply_flip_masks(flagged.filter("overload IS NOT NULL"), high_bit_balls)
    rebucketed = expanded.withColumns(
        {"flips_left": F.lit(0), "bucket": F.col("variant")}
    )
    return flagged.filter("overload IS NULL").drop("overload").unionByName(rebucketed)


def _batch_by_bucket(
    batches: Iterator[pa.RecordBatch], balls: list[np.ndarray], target_variants: int
) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into arrays of whole buckets that expand to about ``target_variants``."""
    ball_sizes = np.array([len(ball) for ball in balls])
    rows = np.empty((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [rows, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        bucket_starts = np.flatnonzero(rows[1:, 0] != rows[:-1, 0]) + 1
        batch_ids = (
            np.cumsum(ball_sizes[rows[:, 3]])[bucket_starts - 1] // target_variants
        )
        *full_batches, rows = np.split(
            rows, bucket_starts[np.diff(batch_ids, prepend=0) > 0]
        )
        yield from full_batches
    if len(rows):
        yield rows


def _expand_in_passes(
    rows: np.ndarray, balls: list[np.ndarray], max_variants: int
) -> Iterator[tuple]:
    """Yield (variants, source fingerprints) in chunks of about ``max_variants``, hash-partitioned by variant."""
    num_passes = -(
        -int(np.array([len(ball) for ball in balls])[rows[:, 3]].sum()) // max_variants
    )
    if num_passes == 1:
        yield _expand_variants(rows, balls)
        return
    for pass_index in range(num_passes):
        parts = []
        for variants, sources in (
            _expand_variants(rows[start::num_passes], balls)
            for start in range(num_passes)
        ):
            in_pass = (
                variants * _PASS_MULTIPLIER >> 32
            ) * num_passes >> 32 == pass_index
            parts.append((variants[in_pass], sources[in_pass]))
        yield tuple(map(np.concatenate, zip(*parts)))


def _expand_variants(
    rows: np.ndarray, balls: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply each row's remaining bit flips and return all variants with their source fingerprints."""
    groups = [(rows[rows[:, 3] == flips], ball) for flips, ball in enumerate(balls)]
    variants = np.concatenate(
        [(group[:, 2, None] ^ ball).ravel() for group, ball in groups]
    )
    sources = np.concatenate([group[:, 1].repeat(len(ball)) for group, ball in groups])
    return variants.view(np.uint64), sources.view(np.uint64)


def _find_colliding_pairs(variants: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Pair each variant's source fingerprints with its nearest source. Return distinct pairs as a (2, n) array.

    Connectivity is preserved: a matching pair has a variant within half the maximum distance, rounded
    down, of one of the two, and the source nearest to that variant is within the maximum distance of both.
    """
    candidates = _find_duplicate_candidates(variants)
    variants = variants[candidates]
    sources = sources[candidates]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    _, group_starts, group_sizes = np.unique(
        variants[order], return_index=True, return_counts=True
    )
    nodes, members = np.unique(sources[order], return_inverse=True)
    centres, members = np.divmod(
        np.unique(members[group_starts].repeat(group_sizes) * len(nodes) + members),
        len(nodes),
    )
    return nodes[np.stack([centres, members])]


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicates plus a few false positives. Each index is packed into its hash's low bits."""
    index_bits = np.uint64(len(values).bit_length())
    packed = np.sort(
        values * _SORT_MULTIPLIER >> index_bits << index_bits
        | np.arange(len(values), dtype=np.uint64)
    )
    collisions = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    return packed[np.union1d(collisions, collisions + 1)] % (np.uint64(1) << index_bits)


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[np.stack([root[non_roots], non_roots])]
