"""Source tables in a data directory, each read from ``<name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import parse_iso_date
from closebook.functions.money import AMOUNT_TYPE
from closebook.sources import flows
from closebook.sources.flows import Flow

SCHEMAS = {
    flow.table: flow.contract.schema for flow in flows.FLOWS if not flow.document
} | {
    "app_log": "event_id bigint, doc string",
    "erp_client": flows.LEGACY_CUSTOMERS.contract.schema,
    "catalog_node": """
        node_id string, snapshot_at timestamp_ntz, system_name string, layer string, node_name string,
        remark string, deps array<string>,
        cols array<struct<
            col_name string, col_type string,
            upstream array<struct<node_id string, col_name string>>,
            tests array<struct<kind string, status string>>>>""",
}

# Default salt for ad hoc reports. It is public and offers no protection, so pass your own when hashing real names.
TEST_SALT = "test-salt"


def date_columns(flow: Flow) -> list[str]:
    """Return the columns that a flow delivers as YYYY-MM-DD strings."""
    return [
        field.name
        for field in flow.contract.fields
        if field.pattern == flows.ISO_DATE_PATTERN
    ]


def cast_to_warehouse_types(df: DataFrame, flow: Flow) -> DataFrame:
    """Cast a flow's validated rows to their warehouse types. Invalid calendar dates become null."""
    amount_cols = [
        field.name for field in flow.contract.fields if field.json_type == "number"
    ]
    date_exprs = {
        name: parse_iso_date(name, shape_checked=True) for name in date_columns(flow)
    }
    return df.withColumns(
        date_exprs | {name: F.col(name).cast(AMOUNT_TYPE) for name in amount_cols}
    )


def select_valid_rows(df: DataFrame, flow: Flow) -> DataFrame:
    """Return the rows that satisfy the contract and have valid dates, cast to warehouse types for reporting."""
    valid_df = cast_to_warehouse_types(df.filter(flow.conforms()), flow)
    for name in date_columns(flow):
        valid_df = valid_df.filter(f"{name} IS NOT NULL")
    return valid_df


class Sources:
    """Reader for a directory of source tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a raw source table without validation."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def accepted(self, flow: Flow) -> DataFrame:
        """Return the rows that satisfy the flow's contract, unchanged."""
        return self.table(flow.table).filter(flow.conforms())

    def sales(self) -> DataFrame:
        """Return the CRM sales that satisfy their contract."""
        return self.accepted(flows.SALES)

    def budget(self) -> DataFrame:
        """Return the valid budget lines across all versions."""
        return select_valid_rows(self.table("fin_budget"), flows.BUDGET)

    def forecast(self) -> DataFrame:
        """Return the valid forecast lines across all revisions."""
        return select_valid_rows(self.table("fin_forecast"), flows.FORECAST)

    def catalog(self) -> DataFrame:
        """Return all snapshots of the warehouse catalog."""
        return self.table("catalog_node")
