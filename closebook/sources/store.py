"""Named Parquet tables under a root directory, overwritten in full or by month partition."""

import json
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import chain, count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.files import HadoopFileSystem
from closebook.functions import sql_name
from closebook.functions.dates import format_year_month
from closebook.parquet import delta_encoding_options
from closebook.session import run_in_parallel

MONTH_PARTITION = "mois"

_MONTH_SLOTS_KEY = "months"


class MonthStats(NamedTuple):
    """A month partition's row count and the fingerprint of its data and schema."""

    row_count: int
    fingerprint: str


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or counts, without starting Python workers."""
    records_json = F.lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{schema}>>"))
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if HadoopFileSystem(spark).exists(path) else [])
    )


class TableStore:
    """A directory of tables, each updated atomically.

        <root>/<name>/a/, b/         the current and previous versions
        <root>/<name>/_table.json    metadata: current version, schema and properties

    A write overwrites the older version and only then commits it to ``_table.json``. A failed
    write therefore leaves the table unchanged, and reads of the previous version can complete.

    Tables overwritten by month use ``months/slot=<n>/`` instead of the two versions. Their
    ``_table.json`` maps each month to its slot and data fingerprint.

    ``compression`` is the Parquet codec for full overwrites and defaults to the session's codec.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str | None = None):
        self.spark = spark
        self.root = root
        self._compression = compression
        self._files = HadoopFileSystem(spark)

    def path(self, name: str) -> str:
        """Return the Parquet directory of a table's current version or month partitions."""
        return f"{self._folder(name)}/{self._describe(name)['version']}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        by_month: str | None = None,
        packed: bool = False,
        **properties: Any,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table.

        ``by_month`` is the date column used to partition the files by month.
        ``packed`` enables delta encoding, which suits large tables of IDs and amounts; see ``delta_encoding_options``.
        """
        current_metadata = self._files.read_json(self._record(name)) or {}
        version = "b" if current_metadata.get("version") == "a" else "a"
        version_path = f"{self._folder(name)}/{version}"
        self._files.require_replaceable(self._folder(name), besides=("a", "b"))
        self._files.require_replaceable(version_path)
        writer = rows.write
        if by_month:
            # Rebalancing colocates each month's rows and splits months that are too large for one task.
            monthly_df = rows.withColumn(
                MONTH_PARTITION, format_year_month(by_month)
            ).hint("rebalance", MONTH_PARTITION)
            writer = monthly_df.write.partitionBy(MONTH_PARTITION)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.options(
            **(delta_encoding_options(rows.schema) if packed else {})
        ).parquet(version_path, compression=self._compression)
        metadata = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "by_month": by_month,
        }
        self._files.write_json(
            self._record(name), metadata | {"properties": properties}
        )
        return self._scan(name, metadata)

    def supersede(
        self, name: str, rows: DataFrame, by_month: str | None = None, **properties: Any
    ) -> DataFrame:
        """Like ``replace``, but overwrite both versions, for tables whose previous data must not be retained."""
        if self.exists(name):
            rows = self.replace(name, rows, by_month, **properties)
        return self.replace(name, rows, by_month, **properties)

    def replace_months(
        self, name: str, rows: DataFrame, by_month: str, **properties: Any
    ) -> dict[str, str]:
        """Replace the table's entire contents with ``rows``, writing only the month partitions that changed.

        Returns the action for each month: 'added', 'replaced', 'kept' or 'expired'. A month is kept, with its
        files untouched, if its rows (including duplicate counts) and schema are unchanged. Raises ValueError
        if ``by_month`` contains nulls. ``rows`` is scanned twice, the second time only for changed months.

        Expired months are dropped first. New data is written to their slots, then to other free slots, and
        committed atomically. If interrupted, call this method again. A freed slot is deleted if this run
        created it; otherwise its files remain until it is reused, and it is listed by ``unused_folders``.
        """
        current_metadata = self._files.read_json(self._record(name)) or {}
        existing_months = current_metadata.get("months", {})
        monthly_df = rows.withColumn(MONTH_PARTITION, format_year_month(by_month))
        fingerprints = dict(
            monthly_df.groupBy(MONTH_PARTITION).agg(_fingerprint(rows)).collect()
        )
        if None in fingerprints:
            raise ValueError(
                f"Rows without a date in {by_month} belong to no month of {name}"
            )
        self._files.require_replaceable(
            self._folder(name), besides=("a", "b", _MONTH_SLOTS_KEY)
        )
        retained_months = {
            month: entry
            for month, entry in existing_months.items()
            if month in fingerprints
        }
        if retained_months != existing_months:
            self._files.write_json(
                self._record(name), current_metadata | {"months": retained_months}
            )

        unchanged_months = {
            month: entry
            for month, entry in retained_months.items()
            if entry["fingerprint"] == fingerprints[month]
        }
        month_by_slot = {
            entry["slot"]: month for month, entry in existing_months.items()
        }
        expired_slots = [
            slot
            for slot, month in month_by_slot.items()
            if month not in retained_months
        ]
        free_slots = chain(
            expired_slots, (slot for slot in count() if slot not in month_by_slot)
        )
        target_slots = dict(
            zip(sorted(fingerprints.keys() - unchanged_months.keys()), free_slots)
        )
        self._fill_slots(name, monthly_df, target_slots)
        months = unchanged_months | {
            month: {"slot": slot, "fingerprint": fingerprints[month]}
            for month, slot in target_slots.items()
        }
        metadata = {
            "version": _MONTH_SLOTS_KEY,
            "schema": rows.schema.jsonValue(),
            "by_month": by_month,
            "months": months,
        }
        self._files.write_json(
            self._record(name), metadata | {"properties": properties}
        )
        for path in self.unused_folders(name):
            self._files.remove_if_own(path)

        write_actions = {
            month: "replaced" if month in existing_months else "added"
            for month in target_slots
        }
        return (
            dict.fromkeys(existing_months, "expired")
            | dict.fromkeys(unchanged_months, "kept")
            | write_actions
        )

    def folders(self, name: str) -> list[str]:
        """List the directories that hold a table's current data."""
        return self._in_use(name, self._describe(name))

    def unused_folders(self, name: str) -> list[str]:
        """List non-empty slot and version directories the table does not reference. Their owner may delete them."""
        table_path = self._folder(name)
        slot_paths = (
            f"{table_path}/{_MONTH_SLOTS_KEY}/{slot}"
            for slot in self._files.names(f"{table_path}/{_MONTH_SLOTS_KEY}")
        )
        return sorted(
            filter(
                self._files.names,
                {f"{table_path}/a", f"{table_path}/b", *slot_paths}.difference(
                    self.folders(name)
                ),
            )
        )

    def read(self, name: str, month_filter: Column | None = None) -> DataFrame:
        """Read a table using the schema it was written with.

        For tables partitioned by month, ``month_filter`` is a predicate on ``MONTH_PARTITION``
        (formatted as YYYY-MM). Only matching partitions are read.
        """
        return self._scan(name, self._describe(name), month_filter)

    def months(self, name: str) -> dict[str, MonthStats]:
        """Return the stats last recorded by ``replace_months``, keyed and sorted by YYYY-MM. Reads only metadata."""
        fingerprints = {
            month: entry["fingerprint"]
            for month, entry in self._describe_monthly(name)["months"].items()
        }
        return {
            month: MonthStats(int(fingerprint.partition(":")[0]), fingerprint)
            for month, fingerprint in sorted(fingerprints.items())
        }

    def read_months(self, name: str, months: Iterable[str]) -> DataFrame:
        """Read the given ``months``, including the ``MONTH_PARTITION`` column, without listing other directories."""
        metadata = self._describe_monthly(name)
        selected_df = self._scan(
            name,
            metadata
            | {"months": {month: metadata["months"][month] for month in months}},
        )
        return selected_df.withColumn(
            MONTH_PARTITION, format_year_month(metadata["by_month"])
        )

    def properties(self, name: str) -> dict[str, Any]:
        """Return the properties stored in a table's metadata."""
        return self._describe(name)["properties"]

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return self._files.exists(self._record(name))

    def names(self) -> list[str]:
        """List the committed tables in alphabetical order."""
        return [
            name
            for name in self._files.names(self.root)
            if name.isidentifier() and self.exists(name)
        ]

    def read_all(self) -> dict[str, DataFrame]:
        """Read all committed tables, keyed by name."""
        return {name: self.read(name) for name in self.names()}

    def _folder(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(
                f"A table name is made of letters, digits and underscores, got {name!r}"
            )
        return f"{self.root}/{name}"

    def _record(self, name: str) -> str:
        return f"{self._folder(name)}/_table.json"

    def _describe(self, name: str) -> dict[str, Any]:
        metadata = self._files.read_json(self._record(name))
        if metadata is None:
            raise FileNotFoundError(f"No complete table {name!r} under {self.root}")
        return metadata

    def _describe_monthly(self, name: str) -> dict[str, Any]:
        metadata = self._describe(name)
        if "months" not in metadata:
            raise ValueError(
                f"The table {name!r} under {self.root} isn't replaced month by month"
            )
        return metadata

    def _in_use(self, name: str, metadata: Mapping[str, Any]) -> list[str]:
        """List the data directories referenced by ``metadata``."""
        version_path = f"{self._folder(name)}/{metadata.get('version')}"
        if "months" not in metadata:
            return [version_path]
        return [
            f"{version_path}/slot={entry['slot']}"
            for entry in metadata["months"].values()
        ]

    def _fill_slots(
        self, name: str, monthly_df: DataFrame, target_slots: Mapping[str, int]
    ) -> None:
        """Write each month to its slot, using one job for all new slots and one overwrite per existing slot."""
        root = f"{self._folder(name)}/{_MONTH_SLOTS_KEY}"
        new_slots = {
            month: slot
            for month, slot in target_slots.items()
            if self._files.make_folder(f"{root}/slot={slot}")
        }

        def select_months(*months: str) -> DataFrame:
            return monthly_df.filter(F.col(MONTH_PARTITION).isin(*months)).hint(
                "rebalance", MONTH_PARTITION
            )

        def write_new_slots() -> None:
            slot_col = F.create_map(*map(F.lit, chain(*new_slots.items())))[
                F.col(MONTH_PARTITION)
            ]
            writer = (
                select_months(*new_slots)
                .withColumn("slot", slot_col)
                .write.option("partitionOverwriteMode", "dynamic")
            )
            writer.parquet(root, "overwrite", ["slot", MONTH_PARTITION])

        def overwrite_slot(month: str) -> None:
            self._files.require_replaceable(
                slot_path := f"{root}/slot={target_slots[month]}"
            )
            writer = select_months(month).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(slot_path, "overwrite", MONTH_PARTITION)

        overwrite_jobs = [
            partial(overwrite_slot, month)
            for month in target_slots
            if month not in new_slots
        ]
        run_in_parallel(
            self.spark,
            [write_new_slots, *overwrite_jobs] if new_slots else overwrite_jobs,
        )

    def _scan(
        self, name: str, metadata: Mapping[str, Any], month_filter: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        columns = list(schema.names)
        if metadata["by_month"] and MONTH_PARTITION not in columns:
            schema.add(MONTH_PARTITION, "string")
        paths = self._in_use(name, metadata)
        read_options = (
            {"basePath": f"{self._folder(name)}/{_MONTH_SLOTS_KEY}"}
            if metadata.get("months")
            else {}
        )
        df = self.spark.read.schema(schema).options(**read_options).parquet(*paths)
        if month_filter is not None:
            df = df.filter(month_filter)
        return df if df.columns == columns else df.select(*columns)


def _fingerprint(rows: DataFrame) -> Column:
    """Build an order-independent aggregate fingerprint of data and schema: the row count and two sums of 64-bit hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [F.lit(rows.schema.simpleString())]
    hash_inputs += [
        expr
        for name in map(sql_name, rows.columns)
        for expr in (F.isnull(name), F.col(name))
    ]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in range(2)
    )
    return F.concat_ws(":", F.count("*"), *hash_sums)
