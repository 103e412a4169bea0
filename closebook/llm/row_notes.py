"""Attach any number of per-row results ("notes") to their source rows at scan time.

A join would shuffle the texts, and a broadcast has a size limit. Instead, each row gets an address (``place``):
its Parquet file and its row index in that file. Notes are written to the shared directory sorted by address, so
a task that scans a row range reads only the notes for that range. Tasks read them through PyArrow, so the shared
directory must be on a mounted file system, HDFS, S3 or GCS.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import arrow_uri, map_arrow_slices
from closebook.llm.columns import unique_column_name
from closebook.operators.skew import get_shuffle_partitions
from closebook.scratch import materialize, scratch_path

# Notes for rows of the same file share a shard if their row indices differ only in this many low bits.
_ROW_BLOCK_BITS = 11
_ROW_GROUP_BYTES = 1 << 20
_ROW_PRESERVING_NODES = ("Project", "Filter", "SubqueryAlias")


class AddressableRows:
    """``rows`` with an address column, ``place``, that identifies each row across scans.

    Rows read directly from Parquet are not rewritten. Any other input is materialized once, without a shuffle.
    """

    def __init__(self, rows: DataFrame):
        source = rows if _is_parquet_scan(rows) else materialize(rows)
        metadata = source.metadataColumn("_metadata")
        self._name = unique_column_name()
        address = F.struct(
            F.xxhash64(metadata["file_path"]).alias("file"),
            metadata["row_index"].alias("row"),
        )
        self.rows, self.place = source.withColumn(self._name, address), F.col(
            self._name
        )

    def only(self, included: DataFrame) -> DataFrame:
        """Return the rows whose ``place`` is in ``included``."""
        return self.rows.filter(self._is_among(included))

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the rows whose ``place`` is not in ``excluded``."""
        return self.rows.filter(~self._is_among(excluded))

    def over_notes(
        self,
        func: Callable[..., Any],
        values: Column,
        notes: DataFrame,
        return_type: str,
    ) -> Column:
        """Apply ``func`` to each row's value and its matching ``notes`` (place, ...), as tuples without ``place``."""
        stored_notes = RowNotes.store(notes)

        def process_batch(batch: pa.StructArray) -> list:
            addresses, batch_values = batch.flatten()
            return list(
                map(func, batch_values.to_pylist(), stored_notes.read(addresses))
            )

        return map_arrow_slices(
            process_batch,
            F.struct(self.place.alias("place"), values.alias("value")),
            return_type,
        )

    def unplaced(self, rows: DataFrame) -> DataFrame:
        """Drop the address column from a DataFrame derived from ``self.rows``."""
        return rows.drop(self._name)

    def _is_among(self, addresses: DataFrame) -> Column:
        return self.over_notes(
            lambda _, notes: bool(notes),
            F.lit(True),
            addresses.select("place"),
            "boolean",
        )


@dataclass(frozen=True)
class RowNotes:
    """A handle to stored notes. Only the handle is serialized with the tasks."""

    uri: str
    shards: int

    @classmethod
    def store(cls, notes: DataFrame) -> "RowNotes":
        """Write (place, ...) rows to sharded Parquet. An address may have any number of notes."""
        spark = notes.sparkSession
        notes_dir = scratch_path(spark, "notes")
        n_shards = get_shuffle_partitions(spark)
        shard = F.pmod(
            F.col("file").bitwiseXOR(F.shiftright("row", _ROW_BLOCK_BITS)),
            F.lit(n_shards),
        )
        sharded = notes.select("place.*", *notes.drop("place").columns).withColumn(
            "shard", shard
        )
        sorted_notes = sharded.repartition("shard").sortWithinPartitions(
            "shard", "file", "row"
        )
        sorted_notes.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            notes_dir, partitionBy="shard"
        )
        return cls(arrow_uri(spark, notes_dir), n_shards)

    def read(self, addresses: pa.StructArray) -> list[list[tuple]]:
        """Read the notes for each address, omitting the address fields. Runs on an executor."""
        fs, notes_dir = FileSystem.from_uri(self.uri)
        if fs.get_file_info(notes_dir).type == FileType.NotFound:
            raise FileNotFoundError(
                f"This executor doesn't see the shared folder {self.uri}"
            )
        files, rows = (field.to_numpy() for field in addresses.flatten())
        shards = (files ^ rows >> _ROW_BLOCK_BITS) % self.shards
        notes_by_address = defaultdict(list)
        for shard, file in np.unique(np.column_stack([shards, files]), axis=0).tolist():
            path = f"{notes_dir}/shard={shard}"
            row_indices = rows[(shards == shard) & (files == file)]
            if fs.get_file_info(path).type != FileType.NotFound:
                filters = [
                    ("file", "=", file),
                    ("row", ">=", row_indices.min()),
                    ("row", "<=", row_indices.max()),
                ]
                notes = pq.read_table(
                    path,
                    filesystem=fs,
                    filters=filters,
                    partitioning=None,
                    use_threads=False,
                )
                for note in zip(*(column.to_pylist() for column in notes.columns)):
                    notes_by_address[note[:2]].append(note[2:])
        return [
            notes_by_address.get(address, [])
            for address in zip(files.tolist(), rows.tolist())
        ]


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the plan is deterministic and each row maps to its own row of a Parquet file."""
    node = plan = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_PRESERVING_NODES:
        node = node.children().head()
    if node.nodeName() != "LogicalRelation" or not plan.deterministic():
        return False
    try:
        metadata_schema = (
            rows.select(rows.metadataColumn("_metadata")).schema[0].dataType
        )
    except AnalysisException:
        return False
    # A relation lists a file twice if its path was given twice.
    return "row_index" in metadata_schema.names and len(
        node.relation().inputFiles()
    ) == len(rows._jdf.inputFiles())
