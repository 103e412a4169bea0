"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

The buckets of a few hash tables are partitioned into cells. Each query is routed to the cells containing its
probed buckets and scored against their vectors by matrix multiplication, so pairs are never expanded into rows.
The top candidates from all tables are then merged. Skewed cells are split into tiles, so a single bucket can
hold any fraction of the vectors without any being dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm.batches import map_arrow_slices
from closebook.llm.reranking import TopKRanker, Vectors, as_matrix
from closebook.llm.stable_hashing import MAX_HASHES, HashFamily
from closebook.operators.skew import salted_join, get_shuffle_partitions
from closebook.scratch import materialize, materialize_measured
from closebook.sources.store import TableStore

_TABLE = "entries"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ("table", "cell", "stored_strip", "query_strip")
_QUERY_SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class IndexSettings:
    """Tuning targets for an index, and limits on its sample and task sizes."""

    k: int = 20
    # Target fraction of true neighbours that the sampled queries must retrieve.
    recall: float = 0.97
    tables: int = 3
    max_probes: int = 256
    sample_queries: int = 128
    sample_vectors: int = 2048
    # Approximate number of stored vector components per task. Queries get a sixteenth of this budget.
    tile_components: int = 1 << 22


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: (id, vector, buckets) entries and the hash family fitted to them."""

    entries: DataFrame
    size: int
    family: HashFamily
    settings: IndexSettings

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        settings: IndexSettings = IndexSettings(),
    ) -> "NeighbourIndex":
        """Build an index, tuning bucket width, hashes and probes to reach ``settings.recall`` at minimum cost.

        Tuning finds the exact neighbours of ``sample_queries`` vectors in one full scan, and estimates bucket
        occupancy from ``sample_vectors`` vectors. Only these are collected to the driver. Identical vectors tie
        for every query, so keeping only the k + 1 smallest ids in each group of duplicates is lossless.

        Rows are skipped if the id is null, or if the vector is null, is zero, has a null or non-finite
        component, or has a squared norm that overflows. Shorter vectors are zero-padded. Duplicate rows count
        once, empty input produces an index that returns no results, and other columns are ignored.
        """
        duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        ranked = _filter_valid_vectors(df, id_col, vector_col).withColumn(
            "place", duplicate_rank
        )
        capped = ranked.filter(F.col("place") <= settings.k + 1)
        stored, metrics = materialize_measured(
            capped.distinct(),
            size="count(*)",
            dimensions="max(size(vector))",
            longest="sqrt(max(squares))",
        )
        stored = stored.select("id", "vector")
        initial_family = HashFamily.draw(
            metrics["dimensions"] or 1,
            metrics["longest"] or 1.0,
            settings.tables,
            MAX_HASHES,
        )
        family = _fit_hash_family(
            replace(initial_family, probes=settings.max_probes),
            stored,
            metrics["size"],
            settings,
        )

        def compute_buckets(vectors: pa.Array) -> list:
            return family.buckets(as_matrix(vectors, family.dimensions)).tolist()

        entries = stored.withColumn(
            "buckets", map_arrow_slices(compute_buckets, F.col("vector"), "array<long>")
        )
        return cls(materialize(entries), metrics["size"], family, settings)

    def save(self, path: str) -> None:
        """Atomically write the index to a directory so that other applications can ``load`` it."""
        family_params = {
            name: np.asarray(value).tolist()
            for name, value in vars(self.family).items()
        }
        metadata = {
            "size": self.size,
            "family": family_params,
            "shape": self.family.directions.shape,
        }
        store = TableStore(self.entries.sparkSession, path)
        store.replace(_TABLE, self.entries, settings=vars(self.settings), **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an index written by ``save``."""
        store = TableStore(spark, path)
        metadata = store.properties(_TABLE)
        shapes = {
            "directions": metadata["shape"],
            "offsets": metadata["shape"][:2],
            "multipliers": metadata["shape"][:2],
        }
        family_params = metadata["family"] | {
            name: np.reshape(metadata["family"][name], shape)
            for name, shape in shapes.items()
        }
        return cls(
            store.read(_TABLE),
            metadata["size"],
            HashFamily(**family_params),
            IndexSettings(**metadata["settings"]),
        )

    def search(
        self, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Return each query's k approximate nearest neighbours as (query_id, rank, vec_id, score).

        ``score`` is the double-precision inner product of the original vectors, with ties broken by the smaller
        id. An entry with the same id as the query is excluded. Queries whose buckets contain fewer than k
        candidates fall back to exact search. Queries are validated as in ``build``; empty input returns no rows.
        """
        valid_queries = self._asked(queries, id_col, vector_col)
        results = materialize(self._nearest(valid_queries, self.entries, self.family))
        complete_ids = results.filter(F.col("rank") == self.settings.k).selectExpr(
            "query_id AS id"
        )
        fallback_queries, metrics = materialize_measured(
            valid_queries.join(complete_ids, "id", "anti"), queries="count(*)"
        )
        if not metrics["queries"]:
            return results
        return results.join(complete_ids.toDF("query_id"), "query_id", "semi").union(
            self._exact(fallback_queries)
        )

    def recall(
        self, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> float:
        """Return the fraction of true neighbours that ``search`` retrieves, measured against exact search."""
        exact = self._exact(self._asked(queries, id_col, vector_col))
        retrieved = (
            self.search(queries, id_col, vector_col)
            .selectExpr("query_id", "vec_id", "1 AS found")
            .distinct()
        )
        recall_df = exact.join(retrieved, ["query_id", "vec_id"], "left").selectExpr(
            "avg(coalesce(found, 0))"
        )
        return recall_df.fillna(1.0).first()[0]

    def _asked(self, queries: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries, id_col, vector_col).distinct()
        return materialize(
            valid_queries.select(
                "id", F.slice("vector", 1, self.family.dimensions).alias("vector")
            )
        )

    def _exact(self, queries: DataFrame) -> DataFrame:
        return self._nearest(
            queries,
            self.entries.withColumn("buckets", F.expr("array(0L)")),
            self.family.undivided(),
        )

    def _nearest(
        self, queries: DataFrame, entries: DataFrame, family: HashFamily
    ) -> DataFrame:
        k = self.settings.k
        tile_rows = max(1, self.settings.tile_components // family.dimensions)
        num_cells = max(1, math.ceil(self.size / tile_rows))

        def rerank(stored_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
            return _rerank_tile(stored_tile, query_tile, family.dimensions, k)

        def compute_cell_probes(vectors: pa.Array) -> pa.Array:
            return _group_probes_by_cell(
                family.probe_sequences(as_matrix(vectors, family.dimensions)), num_cells
            )

        cell_entries = entries.selectExpr(
            "id", "vector", "posexplode(buckets) AS (table, bucket)"
        )
        cell_entries = cell_entries.withColumn(
            "cell", F.pmod("bucket", F.lit(num_cells))
        )
        probe_schema = "array<struct<table: int, cell: long, probes: array<long>>>"
        with_probes = queries.withColumn(
            "visits",
            map_arrow_slices(
                compute_cell_probes, F.col("vector"), probe_schema, _QUERY_SLICE_BYTES
            ),
        )
        cell_probes = materialize(with_probes).select(
            "id", "vector", F.inline("visits")
        )
        stored_tiles, query_tiles = _assign_tiles(cell_entries, cell_probes, tile_rows)
        candidates = (
            stored_tiles.groupBy(*_TILE_KEYS)
            .cogroup(query_tiles.groupBy(*_TILE_KEYS))
            .applyInArrow(rerank, _CANDIDATE_SCHEMA)
        )
        return (
            _top_k_candidates(candidates, k)
            .distinct()
            .select("query_id", "rank", "vec_id", "score")
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (id, vector, squares) for valid rows. A null or NaN component also fails the squared norm check."""
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    with_squared_norm = vectors.withColumn(
        "squares", F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    )
    return with_squared_norm.filter(
        "id IS NOT NULL AND squares > 0 AND squares < double('inf')"
    )


def _fit_hash_family(
    family: HashFamily, stored: DataFrame, num_vectors: int, settings: IndexSettings
) -> HashFamily:
    """Tune the hash family on the exact neighbours of a sample of the stored vectors."""
    dimensions, k = family.dimensions, settings.k
    sample_size = max(settings.sample_vectors, settings.sample_queries)
    row_hash = F.xxhash64("id", "vector")
    # Filter first; otherwise every task would send a full-size sample to the driver.
    sample_df = (
        stored.filter(F.pmod(row_hash, F.lit(max(num_vectors, 1))) < 2 * sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
    )
    sample = Vectors.of(sample_df.toArrow(), dimensions)
    queries = Vectors(*(field[: settings.sample_queries] for field in sample))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranker = TopKRanker(queries, Vectors.of(batch, dimensions), k)
            ranker.compare(np.arange(len(queries.ids)), np.arange(len(batch)))
            query_indices, neighbour_indices, scores = ranker.nearest()
            columns = [
                query_indices,
                batch["id"].take(neighbour_indices),
                scores,
                batch["vector"].take(neighbour_indices),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "vector"])

    candidates = stored.mapInArrow(
        score_batches,
        f"{_CANDIDATE_SCHEMA}, vector {stored.schema['vector'].dataType.simpleString()}",
    )
    exact = _top_k_candidates(candidates, k).toArrow()
    query_indices = exact["query_id"].to_numpy()
    neighbour_matrix = as_matrix(exact["vector"], dimensions)
    neighbours = [neighbour_matrix[query_indices == i] for i in range(len(queries.ids))]
    return family.tuned(
        queries.matrix, neighbours, sample.matrix, num_vectors, settings.recall
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top k distinct candidates with their ``rank``. Spark prunes per task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _assign_tiles(
    cell_entries: DataFrame, cell_probes: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Tile each cell: hash each row to one strip on its own side and replicate it to every strip on the other."""
    cell_keys = list(_TILE_KEYS[:2])
    both_sides = cell_entries.selectExpr(*cell_keys, "true AS is_stored").union(
        cell_probes.selectExpr(*cell_keys, "false")
    )
    strip_counts = both_sides.groupBy(cell_keys).agg(
        F.expr(f"ceil(count_if(is_stored) / {tile_rows}) AS stored_strips"),
        F.expr(
            f"ceil(count_if(NOT is_stored) / {max(1, tile_rows // 16)}) AS query_strips"
        ),
    )
    strip_counts, metrics = materialize_measured(
        strip_counts.filter("stored_strips > 0 AND query_strips > 0"),
        tiles="coalesce(sum(stored_strips * query_strips), 0)",
    )
    num_partitions = max(
        get_shuffle_partitions(cell_entries.sparkSession), metrics["tiles"] // 16
    )

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = salted_join(df, strip_counts, cell_keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {side}_strips) AS {side}_strip",
            f"explode(sequence(0, {other_side}_strips - 1)) AS {other_side}_strip",
        )
        return tiled.repartition(num_partitions, *_TILE_KEYS)

    return partition_by_tile(cell_entries, "stored", "query"), partition_by_tile(
        cell_probes, "query", "stored"
    )


def _group_probes_by_cell(sequences: np.ndarray, num_cells: int) -> pa.Array:
    """Group each query's probe sequences into (table, cell, probes), preserving probe order within each cell."""
    probes = np.take_along_axis(
        sequences, (sequences % num_cells).argsort(kind="stable"), -1
    )
    is_group_start = np.diff(probes % num_cells, prepend=-1) != 0
    offsets = np.append(np.flatnonzero(is_group_start), probes.size)
    query_indices, table_indices, _ = np.nonzero(is_group_start)
    fields = [
        table_indices.astype(np.int32),
        probes[is_group_start] % num_cells,
        pa.ListArray.from_arrays(offsets, probes.ravel()),
    ]
    cell_probes = pa.StructArray.from_arrays(fields, ["table", "cell", "probes"])
    return pa.ListArray.from_arrays(
        query_indices.searchsorted(np.arange(len(sequences) + 1)), cell_probes
    )


def _rerank_tile(
    stored_tile: pa.Table, query_tile: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top k candidates for each query in the tile, from the buckets it probes."""
    queries = Vectors.of(query_tile, dimensions)
    stored = Vectors.of(stored_tile, dimensions)
    ranker = TopKRanker(queries, stored, k)
    positions_by_bucket = _positions_by_value(stored_tile["bucket"].to_numpy())
    query_indices = pc.list_parent_indices(query_tile["probes"]).to_numpy()
    for bucket, probe_positions in _positions_by_value(
        pc.list_flatten(query_tile["probes"]).to_numpy()
    ).items():
        if bucket in positions_by_bucket:
            ranker.compare(query_indices[probe_positions], positions_by_bucket[bucket])
    query_indices, neighbour_indices, scores = ranker.nearest()
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": stored.ids[neighbour_indices],
            "score": scores,
        }
    )


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))
