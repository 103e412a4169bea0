"""Writer for a single JSON document whose arrays come from DataFrames of any size."""

import json
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.files import HadoopFileSystem
from closebook.scratch import scratch_path
from closebook.session import run_in_parallel
from closebook.sources.flows import to_json_record


def write_document(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write ``document`` as JSON, atomically replacing the file at ``path``.

    Values are nested mappings, plain values, or functions that return a DataFrame. Executors
    serialize each DataFrame as an array of objects, preserving row order. The part files are then
    concatenated as bytes, so rows are never collected in memory. Decimals keep their exact digits.
    """
    chunks = list(_iter_json_fragments(document))
    array_dirs = iter(
        run_in_parallel(
            spark,
            (partial(_write_json_rows, chunk) for chunk in chunks if callable(chunk)),
        )
    )
    fs = HadoopFileSystem(spark)
    with fs.create(path) as stream:
        for chunk in chunks:
            if not callable(chunk):
                stream.write(chunk.encode())
                continue
            array_dir, has_rows = next(array_dirs), False
            for part_file in fs.names(array_dir):
                has_rows |= fs.copy_into(
                    stream, f"{array_dir}/{part_file}", skip=0 if has_rows else len(",")
                )


def _iter_json_fragments(value: Any) -> Iterator[str | Callable[[], DataFrame]]:
    if isinstance(value, Mapping):
        yield "{"
        for index, (key, member) in enumerate(value.items()):
            yield ("," if index else "") + json.dumps(key) + ":"
            yield from _iter_json_fragments(member)
        yield "}"
    elif callable(value):
        yield from ("[", value, "]")
    else:
        yield (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=False, default=str)
        )


def _write_json_rows(define: Callable[[], DataFrame]) -> str:
    df = define()
    array_dir = scratch_path(df.sparkSession, "array")
    df.select(F.concat(F.lit(","), to_json_record("*"))).write.text(
        array_dir, compression="none"
    )
    return array_dir
