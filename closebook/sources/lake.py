"""The data lake's storage layers under one root directory."""

from pyspark.sql import SparkSession

from closebook.scratch import scratch_path
from closebook.sources.bronze import BronzeStore
from closebook.sources.store import TableStore

# JSON Lines repeats the keys in every record, so even the fastest codec compresses it well.
SCRATCH_COMPRESSION = "snappy"
# Parquet encodings don't shrink a column of JSON payloads, so its size depends on the codec alone.
RAW_COMPRESSION = "zstd"


class Lake:
    """Data moves from ``bronze`` through ``raw`` and ``migration`` to ``marts``, then ``published``.

    ``profiles`` holds one dataset per access profile, ``captures`` holds the warehouse metadata
    snapshots, and ``reports`` holds job metrics: counts, test results and scores.
    New bronze runs are written with ``bronze_compression``; runs in any codec can be read.
    """

    def __init__(
        self, spark: SparkSession, root: str, bronze_compression: str = "none"
    ):
        self.spark = spark
        self.root = root
        self.bronze = BronzeStore(spark, f"{root}/bronze", bronze_compression)
        self.raw = TableStore(spark, f"{root}/raw", RAW_COMPRESSION)
        self.migration = TableStore(spark, f"{root}/migration")
        self.marts = TableStore(spark, f"{root}/marts")
        self.published = TableStore(spark, f"{root}/published")
        self.profiles = TableStore(spark, f"{root}/profiles")
        self.captures = TableStore(spark, f"{root}/captures")
        self.reports = TableStore(spark, f"{root}/reports")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory, for a job whose tables are temporary.

        Only that job reads its bronze runs, so they are compressed.
        """
        return cls(spark, scratch_path(spark, "lake"), SCRATCH_COMPRESSION)
