"""Apply Python functions to Arrow batches of text with bounded memory, regardless of batch or document size."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from closebook.files import HadoopFileSystem

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 17
# Safe split points in UTF-8 text.
WORD_BOUNDARY = re.compile(rb"\s")
CHAR_BOUNDARY = re.compile(rb"(?![\x80-\xbf])")

_BYTES_PER_ROW = 200


def map_arrow_slices(
    kernel: Callable[[pa.Array], list],
    column: Column,
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of at most ``slice_bytes`` (or a single value). It must return one result per value."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch, slice_bytes):
                yield pa.array(kernel(chunk), arrow_type)

    # Kernels are deterministic; the flag stops the optimizer from re-evaluating the UDF in a filter on its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(column)


def map_arrow_values(
    func: Callable[[Any], Any], column: Column, returns: str
) -> Column:
    """Apply ``func`` to each value in the Arrow batches. Returned tuples are converted to structs."""
    return map_arrow_slices(
        lambda chunk: [func(value) for value in chunk.to_pylist()], column, returns
    )


def over_rows(
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    rows: DataFrame,
    returns: str,
) -> DataFrame:
    """Stream each partition, in order, through ``transform``, which may yield any number of rows."""
    row_type = to_arrow_type(DataType.fromDDL(returns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, SLICE_BYTES)
        )
        buffer, buffer_bytes = [], 0
        for row in transform(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        ):
            buffer.append(row)
            buffer_bytes += _BYTES_PER_ROW + sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(process_batches, returns)


def blocks(text: bytes, boundary: re.Pattern = WORD_BOUNDARY) -> Iterator[bytes]:
    """Split text into consecutive blocks, each ending at the first ``boundary`` match after ``BLOCK_BYTES`` bytes."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + BLOCK_BYTES)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that PyArrow can open on an executor."""
    return re.sub("^s3[an]:", "s3:", HadoopFileSystem(spark).uri(path))


def _split_batch(
    batch: pa.Array | pa.RecordBatch, slice_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    if len(batch) <= 1 or batch.nbytes <= slice_bytes:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2], slice_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], slice_bytes)
