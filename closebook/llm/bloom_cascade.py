"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the first level's false positives from
a known universe, the third encodes the member keys that pass the second, and so on until a level
has no false positives. Built and probed with native Spark functions only.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import constant
from closebook.scratch import materialize_measured

# At the minimum error rate below, a cascade takes at most 10 MB, regardless of the universe size.
MAX_FILTER_KEYS = 1_000_000

_MIN_ERROR_RATE = 2.0**-44
_LEVEL_ERROR_RATE = 2.0**-6


@dataclass(frozen=True)
class _BloomLevel:
    seed: int
    probes: int
    words: list[int]

    def admits(self, key: Column) -> Column:
        words = constant(self.words, "array<bigint>")

        def is_set(probe: Column) -> Column:
            word, bit = _probe_position(key, self.seed, probe, len(self.words))
            return F.getbit(words[word], bit) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for every key in the universe it was built for."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade from the ``key`` columns of ``members`` and ``universe``. Duplicates are allowed.

        The first level's error rate is chosen to produce about as many false positives as there are
        member keys. The cascade therefore grows only logarithmically with the universe size, and
        only the few keys that pass this level are ever shuffled.
        """
        encoded_keys, count = _store(members.select("key").distinct())
        if not count:
            return cls(())
        if count > MAX_FILTER_KEYS:
            raise ValueError(
                f"A cascade lists at most {MAX_FILTER_KEYS} keys, got {count}"
            )
        universe_size = max(1, universe.agg(F.approx_count_distinct("key")).first()[0])
        levels = [
            _build_level(
                encoded_keys,
                count,
                min(0.5, max(count / universe_size, _MIN_ERROR_RATE)),
                seed=0,
            )
        ]

        candidates = universe.filter(levels[0].admits(F.col("key"))).selectExpr(
            "key", "false AS listed"
        )
        labeled = (
            candidates.union(encoded_keys.selectExpr("key", "true"))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        false_positives, count = _store(labeled.filter("NOT listed").select("key"))
        while count:
            levels.append(
                _build_level(
                    false_positives, count, _LEVEL_ERROR_RATE, seed=len(levels)
                )
            )
            encoded_keys, (false_positives, count) = false_positives, _store(
                encoded_keys.filter(levels[-1].admits(F.col("key")))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership: a key is a member if it passes an odd number of levels before the first rejection."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return is_member


def _store(keys: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_measured(keys, keys="count(*)")
    return materialized, metrics["keys"]


def _probe_position(
    key: Column, seed: int, probe: Column, n_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset for one probe of a key."""
    hashed = F.xxhash64(F.lit(seed), probe, key)
    return (F.shiftrightunsigned(hashed, 6) % n_words).cast("int"), hashed.bitwiseAND(
        63
    ).cast("int")


def _build_level(
    keys: DataFrame, count: int, error_rate: float, seed: int
) -> _BloomLevel:
    n_probes = math.ceil(-math.log2(error_rate))
    n_words = math.ceil(count * n_probes / math.log(2) / 64)
    word, bit = _probe_position(F.col("key"), seed, F.col("probe"), n_words)
    key_probes = keys.withColumn(
        "probe", F.explode(F.sequence(F.lit(1), F.lit(n_probes)))
    )
    bits = key_probes.select(word.alias("word"), bit.alias("bit"))
    words_by_index = dict(
        bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    return _BloomLevel(
        seed, n_probes, [words_by_index.get(index, 0) for index in range(n_words)]
    )
