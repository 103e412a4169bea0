"""A partitioned Parquet table with crash-safe, exactly-once merges of each delivery.

Plain Parquet has no transactions, so each partition has two versions and ``_state.json`` points to
the active ones. A merge overwrites the inactive version of each affected partition, then atomically
replaces the state file. After a failure, a delivery is either fully applied or not applied at all.
Merge cost scales with the affected partitions, not the table size. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.files import HadoopFileSystem

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def sum_by_key(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that groups by ``keys`` and sums all other columns."""

    def combine(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"CAST(sum({name}) AS {dtype}) AS {name}"
            for name, dtype in existing_df.dtypes
            if name not in keys
        )
        return (
            existing_df.unionByName(changes_df)
            .groupBy(*keys)
            .agg(*map(F.expr, sum_exprs))
        )

    return combine


class MergedTable:
    """A Parquet table with idempotent merges, partitioned by the SQL expression ``partition``.

    The expression, such as the month of a date, must produce low-cardinality, non-null values containing
    only letters, digits and hyphens. Rows that are combined must belong to the same partition.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition: str = "'all'"
    ):
        self.spark = spark
        self.root = root
        self._schema = schema
        self._partition = f"CAST({partition} AS string) AS part"
        self._files = HadoopFileSystem(spark)
        self._table = f"{root}/table"
        self._state_file = f"{root}/_state.json"

    def read(self) -> DataFrame:
        """Read the active version of every partition."""
        return self._scan(self._state()["versions"])

    def applied(self, delivery_id: str) -> bool:
        """Return whether the delivery has already been merged."""
        return delivery_id == self._state()["last_delivery"] or self._files.exists(
            self._receipt(delivery_id)
        )

    def merge(
        self, delivery_id: str, changes_df: DataFrame, combine: CombineFn
    ) -> bool:
        """Overwrite the partitions affected by ``changes_df`` with ``combine(existing_df, changes_df)``.

        Returns False without modifying the table if the delivery has already been merged.
        """
        if self.applied(delivery_id):
            return False
        state = self._state()
        staging_path = f"{self.root}/incoming"
        partitioned_df, observation = self._with_parts(changes_df)
        partitioned_df.write.mode("overwrite").parquet(staging_path)
        affected_versions = {
            part: version
            for part, version in state["versions"].items()
            if part in observation.get["parts"]
        }

        existing_df = self._scan(affected_versions)
        merged_df = combine(
            existing_df, self.spark.read.schema(changes_df.schema).parquet(staging_path)
        ).to(existing_df.schema)
        new_versions = self._write_versions(
            merged_df,
            to_b=[
                part for part, version in affected_versions.items() if version == "a"
            ],
        )

        # The state only tracks the latest delivery, so write a commit marker for the previous one first.
        if state["last_delivery"] is not None:
            self._files.write_json(
                self._receipt(state["last_delivery"]),
                {"delivery": state["last_delivery"]},
            )
        unchanged_versions = {
            part: version
            for part, version in state["versions"].items()
            if part not in affected_versions
        }
        self._commit(
            {
                "last_delivery": delivery_id,
                "versions": unchanged_versions | new_versions,
            }
        )
        return True

    def _with_parts(
        self, df: DataFrame, gathered: bool = False
    ) -> tuple[DataFrame, Observation]:
        """Return ``df`` with a ``part`` column, and an Observation that collects its distinct values on write."""
        partitioned_df = df.selectExpr("*", self._partition)
        observation = Observation()
        partitioned_df = (
            partitioned_df.hint("rebalance", "part") if gathered else partitioned_df
        )
        return (
            partitioned_df.observe(observation, F.collect_set("part").alias("parts")),
            observation,
        )

    def _write_versions(self, df: DataFrame, to_b: list[str]) -> dict[str, str]:
        """Write each non-empty partition as version b if in ``to_b``, otherwise a, and return the versions written."""
        partitioned_df, observation = self._with_parts(df, gathered=True)
        writer = partitioned_df.withColumn(
            "version", F.when(F.col("part").isin(to_b), "b").otherwise("a")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._table, "overwrite", ["part", "version"]
        )
        return {part: "b" if part in to_b else "a" for part in observation.get["parts"]}

    def _scan(self, versions: dict[str, str]) -> DataFrame:
        paths = (
            f"{self._table}/part={part}/version={version}"
            for part, version in versions.items()
        )
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _state(self) -> dict:
        return self._files.read_json(self._state_file) or {
            "last_delivery": None,
            "versions": {},
        }

    def _commit(self, state: dict) -> None:
        self._files.write_json(self._state_file, state)

    def _receipt(self, delivery_id: str) -> str:
        return f"{self.root}/applied/{quote(delivery_id, safe='')}.json"
