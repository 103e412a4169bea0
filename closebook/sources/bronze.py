"""The bronze store: every ingestion run of every flow, stored as UTF-8 JSON Lines.

    <root>/<flow>/run_ts=<timestamp>/side=accepted/   records that satisfy the contract
    <root>/<flow>/run_ts=<timestamp>/side=rejected/   dead-letter records, each with its rejection reason
    <root>/<flow>/run_ts=<timestamp>/_run.json        record counts; written last as the commit marker

A run without its ``_run.json`` was interrupted. Readers ignore it and a rerun overwrites it.
"""

import logging
import re
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.files import HadoopFileSystem
from closebook.sources.flows import Flow, to_json_record

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
REJECT_REASON_KEY = "_motif_rejet"
RUN_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%SZ"

_SPLITTABLE_CODECS = ("none", "bzip2")
_MAX_RECORDS_PER_UNSPLITTABLE_FILE = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_run_timestamp() -> str:
    """Format the current UTC time as a run timestamp. These strings sort chronologically."""
    return utc_now().strftime(RUN_TIMESTAMP_FORMAT)


@dataclass(frozen=True)
class Run:
    """Metadata for one completed ingestion run of a flow."""

    flow: str
    run_ts: str
    accepted: int
    rejected: int
    sample_reason: str | None


class BronzeStore:
    """Bronze runs under one root directory. ``compression`` is any codec supported by Spark's text writer.

    Uncompressed and bzip2 files are splittable. With other codecs, files are kept small enough for one task.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str = "none"):
        self.spark = spark
        self.root = root
        self._compression = compression
        self._files = HadoopFileSystem(spark)

    def write_run(
        self,
        flow: Flow,
        run_ts: str,
        rows: DataFrame,
        payload: Column,
        reject_reason: Column,
    ) -> Run:
        """Write accepted rows (null ``reject_reason``) as ``payload``, and rejected rows as is with their reason.

        Both partitions are written and counted in one pass over ``rows``, without a shuffle. An empty
        partition gets no directory. A run that is already complete is left unchanged.
        """
        if not re.fullmatch(r"[0-9]{8}T[0-9]{6}Z", run_ts):
            raise ValueError(f"A run stamp looks like 20260901T020000Z, got {run_ts!r}")
        if completed_run := self.run(flow, run_ts):
            return completed_run

        is_accepted = F.col(REJECT_REASON_KEY).isNull()
        observation = Observation()
        validated_df = rows.withColumn(REJECT_REASON_KEY, reject_reason).observe(
            observation,
            F.count_if(is_accepted).alias("accepted"),
            F.count(REJECT_REASON_KEY).alias("rejected"),
            F.min(REJECT_REASON_KEY).alias("sample_reason"),
        )
        lines = validated_df.select(
            F.when(is_accepted, payload).otherwise(to_json_record("*")).alias("line"),
            F.when(is_accepted, ACCEPTED).otherwise(REJECTED).alias("side"),
        )
        run_dir = self._folder(flow, run_ts)
        writer = lines.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        if self._compression not in _SPLITTABLE_CODECS:
            writer = writer.option(
                "maxRecordsPerFile", _MAX_RECORDS_PER_UNSPLITTABLE_FILE
            )
        writer.partitionBy("side").text(run_dir, compression=self._compression)

        run = Run(flow.name, run_ts, **observation.get)
        self._files.write_json(f"{run_dir}/_run.json", asdict(run))
        log.info("%s: %d accepted, %d rejected", flow.name, run.accepted, run.rejected)
        return run

    def run(self, flow: Flow, run_ts: str) -> Run | None:
        """Return the flow's completed run for ``run_ts``, or None if there is none."""
        metadata = self._files.read_json(f"{self._folder(flow, run_ts)}/_run.json")
        return Run(**metadata) if metadata else None

    def latest_run(self, flow: Flow) -> Run | None:
        """Return the latest completed run with accepted records; its timestamp indicates data freshness.

        If no run accepted any records, return the latest completed run, or None if there is none.
        """
        latest_empty_run = None
        for name in reversed(self._files.names(f"{self.root}/{flow.name}")):
            run = self.run(flow, name.removeprefix("run_ts="))
            if run and run.accepted:
                return run
            latest_empty_run = latest_empty_run or run
        return latest_empty_run

    def records(self, flow: Flow, run_ts: str, side: str = ACCEPTED) -> DataFrame:
        """Read a run's accepted or rejected partition as JSON strings in the column ``data``, skipping blank lines."""
        partition_dir = f"{self._folder(flow, run_ts)}/side={side}"
        lines = self.spark.read.text(
            [partition_dir] if self._files.exists(partition_dir) else []
        )
        return lines.toDF("data").filter(r"btrim(data, ' \t') != ''")

    def _folder(self, flow: Flow, run_ts: str) -> str:
        return f"{self.root}/{flow.name}/run_ts={run_ts}"
