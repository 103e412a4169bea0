"""Base class and helpers for streaming jobs with a file source, a checkpoint and a stored result."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closebook.operators.skew import get_shuffle_partitions
from closebook.sources.merged import CombineFn, MergedTable
from closebook.sources.tables import SCHEMAS

# Arbitrarily late data is accepted, so state is never evicted. RocksDB keeps it on disk
# rather than on the heap, and checkpoints only what changed.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored result."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute'; by default, process available data and stop.

        The number of state ``partitions`` is fixed permanently on the first start. It defaults to the
        session's shuffle partition count, so size that for the expected state.
        """
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in ROCKSDB_STATE_STORE_CONF.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            partitions or get_shuffle_partitions(spark)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        with _temporary_conf(spark, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, partitions=partitions).awaitTermination()


def merge_batch(
    table: MergedTable, batch_id: int, changes_df: DataFrame, combine: CombineFn
) -> None:
    """Merge a micro-batch exactly once."""
    if not table.merge(f"batch-{batch_id}", changes_df, combine):
        # A replayed batch is already in the table, but must still run for its state to be committed.
        changes_df.write.format("noop").mode("overwrite").save()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration while a query copies it at startup."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
