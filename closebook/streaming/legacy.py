"""Streaming ingestion of legacy ERP lines from export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closebook.functions.money import TOTAL_TYPE, sum_or_zero
from closebook.plans.ingestion.checks import LEGACY_REJECT_RATE_CONDITION
from closebook.plans.migration.lines import parse_lines
from closebook.sources.flows import LEGACY_LINES
from closebook.sources.merged import MergedTable, sum_by_key
from closebook.streaming.job import StreamJob


class LegacyCleaningJob(StreamJob):
    """Validate and clean each line, quarantine the rejects, and maintain a summary per company.

    Each micro-batch writes to its own directory, overwritten on replay, and is merged into the summary exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"cdsoc string, accepted bigint, rejected bigint, to_fix bigint, montant_ht {TOTAL_TYPE}"
        self._summary = MergedTable(spark, f"{root}/summary", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = parse_lines(stream_df).withColumn(
            "motif_rejet", LEGACY_LINES.reason()
        )
        routed_df = validated_df.selectExpr(
            "*", "IF(motif_rejet IS NULL, 'cleaned', 'rejects') AS destination"
        )
        return routed_df.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        totals_df = self._summary.read().selectExpr("*", "accepted + rejected AS total")
        return totals_df.selectExpr(
            "* EXCEPT (total)",
            "rejected / total AS reject_rate",
            f"{LEGACY_REJECT_RATE_CONDITION} AS within_bounds",
        )

    def lines(self, destination: str) -> DataFrame:
        """Read the 'cleaned' lines, or the 'rejects' with their rejection reason."""
        lines_df = self.spark.read.parquet(f"{self.root}/lines")
        return lines_df.filter(F.col("destination") == destination).drop(
            "batch", "destination"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.root}/lines/batch={batch_id}"
        batch_df.write.mode("overwrite").partitionBy("destination").parquet(batch_path)
        stored_df = self.spark.read.schema(batch_df.schema).parquet(batch_path)
        company_summary_df = stored_df.groupBy("cdsoc").agg(
            F.expr("count_if(motif_rejet IS NULL) AS accepted"),
            F.expr("count(motif_rejet) AS rejected"),
            F.expr(
                "count_if(motif_rejet IS NULL AND centre_libelle IS NULL) AS to_fix"
            ),
            sum_or_zero(F.expr("IF(motif_rejet IS NULL, montant_ht, NULL)")).alias(
                "montant_ht"
            ),
        )
        self._summary.merge(
            f"batch-{batch_id}", company_summary_df, sum_by_key(["cdsoc"])
        )
