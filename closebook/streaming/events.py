"""Streaming ingestion and aggregation of application events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closebook.functions.dates import truncate_to_hour
from closebook.plans.ingestion.staging import cast_event_fields
from closebook.sources.flows import EVENTS
from closebook.sources.merged import MergedTable, sum_by_key
from closebook.sources.store import read_parquet_or_empty
from closebook.streaming.job import StreamJob, merge_batch


class EventIngest(StreamJob):
    """Route valid documents to bronze and invalid ones to rejects, with a rejection reason.

    Both are partitions of one file sink, whose metadata log commits them atomically and exactly once.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        routed_df = stream_df.withColumn("motif_rejet", EVENTS.reason()).selectExpr(
            "*", "IF(motif_rejet IS NULL, 'bronze', 'rejects') AS destination"
        )
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy("destination")
            .option("path", f"{self.root}/events")
        )

    def read(self) -> DataFrame:
        schema = "event_id bigint, doc string, motif_rejet string, destination string"
        events_df = read_parquet_or_empty(self.spark, f"{self.root}/events", schema)
        return events_df.select("event_id", "destination", "motif_rejet", "doc")


class HourlyEventCounts(StreamJob):
    """Count valid events and errors by hour and event type, deduplicated by document content.

    The state store holds one 16-byte digest per distinct document. Each micro-batch merges the counts
    of its new documents into the stored table, rewriting only the affected month partitions.
    """

    KEYS = ("heure", "event_type")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "heure timestamp_ntz, event_type string, event_count bigint, error_count bigint"
        self._hours = MergedTable(
            spark, f"{root}/hours", schema, partition="trunc(date(heure), 'month')"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Use explode to drop events with a null timestamp; a filter would parse each document twice.
        hour_col = F.explode(F.array_compact(F.array(truncate_to_hour("event_ts"))))
        events_df = cast_event_fields(stream_df.filter(EVENTS.conforms())).select(
            F.expr("unhex(left(sha2(doc, 256), 32)) AS digest"),
            hour_col.alias("heure"),
            "event_type",
            "niveau",
        )
        return events_df.dropDuplicates(["digest"]).writeStream.foreachBatch(
            self._count
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*self.KEYS).agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(niveau = 'error') AS error_count"),
        )
        merge_batch(self._hours, batch_id, counts_df, sum_by_key(self.KEYS))
