"""A read-only archive of the legacy ERP's raw lines, for use after the system is decommissioned.

    <root>/a/, b/              two versions: current and previous
        lines/kind=<key>/      one full copy per search key, sorted by that key across files
        index/                 min and max key value of each file
    <root>/_archive.json       manifest pointing to the current version

A customer's lines are spread across documents, so no single sort order suits both keys. With one copy per key, a
search reads only the files whose min/max range contains the value. A hot key can span several files.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.files import HadoopFileSystem
from closebook.operators.reshape import union_all
from closebook.operators.skew import salted_join
from closebook.plans.migration.audit import (
    SEARCH_KINDS,
    join_requests_to_lines,
    look_up_lines,
)
from closebook.scratch import materialize_measured
from closebook.sources.delimited import (
    RAW_LINE_COLUMN,
    WINDOWS_CSV_OPTIONS,
    read_export,
)
from closebook.sources.flows import LEGACY_LINES

FIELDS = tuple(field.name for field in LEGACY_LINES.contract.fields)
# Target file count per sorted copy, subject to the (min, max) bounds on lines per file.
FILES_PER_KEY = 64
LINES_PER_FILE = (2_000, 1_000_000)
# Maximum requests served from the index. Larger batches would read most files anyway, so they are joined to one copy.
MAX_INDEXED_REQUESTS = 1000

_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*FIELDS, "damaged_line"))
_INDEX_SCHEMA = "kind string, file string, first string, last string"


class RecordArchive:
    """An archive stored under ``root``. Each line has the twelve unmodified source fields plus ``damaged_line``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark)
        self._record = f"{root}/_archive.json"

    def store(
        self,
        export: str,
        csv_options: Mapping[str, str] = WINDOWS_CSV_OPTIONS,
        lines_per_file: int | None = None,
    ) -> None:
        """Atomically replace the archive with an export's lines, without validating, trimming or dropping any.

        A line with too few or too many fields keeps its parsed fields, and its raw text is stored in ``damaged_line``.
        """
        export_df = read_export(
            self.spark, export, LEGACY_LINES.contract, csv_options, keep_damaged=True
        )
        lines, metrics = materialize_measured(
            export_df.selectExpr(*FIELDS, f"{RAW_LINE_COLUMN} AS damaged_line"),
            lines="count(*)",
        )
        min_lines, max_lines = LINES_PER_FILE
        lines_per_file = lines_per_file or min(
            max(metrics["lines"] // FILES_PER_KEY, min_lines), max_lines
        )
        version = (
            "b"
            if (self._files.read_json(self._record) or {}).get("version") == "a"
            else "a"
        )
        version_dir = f"{self.root}/{version}"
        for subdir in ("lines", "index"):
            self._files.require_replaceable(f"{version_dir}/{subdir}")

        key_value_args = ", ".join(f"'{kind}', {kind}" for kind in SEARCH_KINDS)
        keyed_lines = lines.selectExpr(
            "*", f"stack({len(SEARCH_KINDS)}, {key_value_args}) AS (kind, value)"
        )
        # Use a salt as the last sort key so a hot key can spread across tasks, even if its lines are identical.
        salted_lines = keyed_lines.withColumn(
            "scatter", F.xxhash64(*FIELDS, F.spark_partition_id())
        )
        writer = (
            salted_lines.orderBy("kind", "value", "scatter")
            .drop("value", "scatter")
            .write
        )
        writer.options(
            maxRecordsPerFile=lines_per_file, partitionOverwriteMode="static"
        )
        writer.parquet(f"{version_dir}/lines", mode="overwrite", partitionBy="kind")

        stored_lines = self.spark.read.schema(f"{_LINE_SCHEMA}, kind string").parquet(
            f"{version_dir}/lines"
        )
        file_keys = stored_lines.selectExpr(
            "kind",
            "_metadata.file_name AS file",
            f"decode(kind, {key_value_args}) AS value",
        )
        index = file_keys.groupBy("kind", "file").agg(
            F.min("value").alias("first"), F.max("value").alias("last")
        )
        index.write.parquet(f"{version_dir}/index", mode="overwrite")
        self._files.write_json(
            self._record, {"version": version, "lines": metrics["lines"]}
        )

    def lines(self, kind: str = SEARCH_KINDS[0]) -> DataFrame:
        """Read all lines from the copy sorted by ``kind``."""
        partition_path = f"{self._current()}/lines/kind={kind}"
        return self.spark.read.schema(_LINE_SCHEMA).parquet(
            *filter(self._files.exists, [partition_path])
        )

    def search(self, kind: str, values: Collection[str]) -> DataFrame:
        """Find exact matches for a small set of document numbers ('numpce') or customer codes ('cdcli')."""
        if kind not in SEARCH_KINDS or isinstance(values, str):
            raise ValueError(
                f"Search by one of {SEARCH_KINDS} for a list of values, got {kind!r} and {values!r}"
            )
        version_dir = self._current()
        search_values = F.lit(list(values)).cast("array<string>")
        index = (
            self.spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{version_dir}/index")
            .filter(F.col("kind") == kind)
        )
        candidate_files = index.filter(
            F.exists(
                search_values,
                lambda value: value.between(F.col("first"), F.col("last")),
            )
        )
        paths = (
            f"{version_dir}/lines/kind={kind}/{row.file}"
            for row in candidate_files.select("file").collect()
        )
        return (
            self.spark.read.schema(_LINE_SCHEMA)
            .parquet(*paths)
            .filter(F.col(kind).isin(list(values)))
        )

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Look up a batch of (kind, search_value) requests, returning the same rows as ``look_up_lines``."""
        lookup_keys, metrics = materialize_measured(
            requests.select("kind", "search_value"), requests="count(*)"
        )
        if metrics["requests"] > MAX_INDEXED_REQUESTS:
            return look_up_lines(self.lines(), lookup_keys)
        request_rows = lookup_keys.dropna().collect()
        matched_dfs = (
            self.search(
                kind,
                {value for request_kind, value in request_rows if request_kind == kind},
            ).selectExpr(f"'{kind}' AS kind", f"{kind} AS search_value", "*")
            for kind in SEARCH_KINDS
        )
        return join_requests_to_lines(union_all(matched_dfs), lookup_keys)

    def with_search_counts(self) -> DataFrame:
        """Return each line with the line counts for its document number and its customer code."""
        lines = self.lines().select(*FIELDS)
        for kind, count_column in zip(
            SEARCH_KINDS, ("document_lines", "customer_lines")
        ):
            lines = salted_join(
                lines,
                self.lines(kind).groupBy(kind).agg(F.count("*").alias(count_column)),
                [kind],
            )
        return lines.select(*FIELDS, "document_lines", "customer_lines")

    def _current(self) -> str:
        if not (manifest := self._files.read_json(self._record)):
            raise FileNotFoundError(f"No complete archive under {self.root}")
        return f"{self.root}/{manifest['version']}"
