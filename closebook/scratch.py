"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

import tempfile
import uuid
from functools import cache, partial
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.files import HadoopFileSystem
from closebook.parquet import delta_encoding_options
from closebook.session import run_in_parallel

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``. Its content goes when the application ends."""
    base_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or _get_fallback_dir(
        spark.sparkContext
    )
    return f"{_get_application_dir(spark, base_dir)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, packed: bool = False) -> DataFrame:
    """Compute ``rows`` once and read them back from shared storage.

    This truncates the lineage like a checkpoint, and also gives Spark the actual size of the result,
    so that later joins are planned on a measured size instead of an estimate.
    ``packed`` enables delta encoding, which suits large tables of ids and amounts; see ``delta_encoding_options``.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.options(
        **(delta_encoding_options(rows.schema) if packed else {})
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observed_df, observation = _attach_observation(rows, aggregates)
    return materialize(observed_df), observation.get


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


class AppendOnlyTable:
    """A scratch table for iterative algorithms, where each iteration appends only its new rows."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "steps")
        self._schema = None

    def add(self, rows: DataFrame, **aggregates: str) -> dict[str, Any]:
        """Append ``rows`` and evaluate SQL aggregates over them in the same pass."""
        observed_df, observation = _attach_observation(rows, aggregates)
        observed_df.write.mode("append").parquet(self._folder)
        self._schema = rows.schema
        return observation.get

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(self._folder)


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [
        F.expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.observe(observation, *metrics), observation


@cache
def _get_application_dir(spark: SparkSession, shared: str) -> str:
    return HadoopFileSystem(spark).make_temporary_folder(shared, "closebook")


def _get_fallback_dir(sc: SparkContext) -> str:
    """Return the context's checkpoint directory, falling back to the system temp directory in local mode only."""
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )
