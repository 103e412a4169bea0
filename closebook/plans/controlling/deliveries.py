"""A single restartable entry point for all outputs generated from the stored marts after a build."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import format_year_month
from closebook.functions.money import total
from closebook.operators.reshape import union_all
from closebook.operators.variance import GRAIN
from closebook.plans.controlling.variance import alerts, export_close
from closebook.plans.governance.publishing import publish_from_marts
from closebook.plans.monitoring.forecast import store_monthly_forecast
from closebook.plans.warehouse.build import build_marts, stage_sources
from closebook.session import run_in_parallel
from closebook.sources.lake import Lake
from closebook.sources.store import TableStore
from closebook.sources.tables import TEST_SALT, Sources

VARIANCE_MART = "fct_ecarts_reel_budget"
ALERTS_TABLE = "budget_alerts"


def store_alerts(marts: TableStore, reports: TableStore) -> DataFrame:
    """Overwrite the alerts table with alerts generated from the variance mart."""
    return reports.replace(
        ALERTS_TABLE,
        alerts(*map(marts.read, (VARIANCE_MART, "dim_centre_cout", "dim_compte"))),
    )


def deliver(
    spark: SparkSession, marts_dir: str, target_dir: str, month: str, as_of: date
) -> DataFrame:
    """Write the closing pack for ``month``, the alerts, the data published as of ``as_of`` and its derived forecast.

    Reads only the marts. Writes ``cloture/``, ``reports/`` and ``published/`` under the target, which may be
    the marts' own lake. Each output is replaced atomically, and a failure blocks only the outputs that
    depend on it. Safe to rerun after an interruption: months already published aren't rewritten.

    Returns the row count and total variance per output and month, computed from the stored data.
    """
    marts = TableStore(spark, marts_dir)
    target = Lake(spark, target_dir)

    def publish_and_forecast() -> tuple[DataFrame, DataFrame]:
        published = publish_from_marts(marts, target.published, as_of)
        # Deduplicate, because a key's actual is repeated on each of its budget lines.
        return published, store_monthly_forecast(
            published.select(*GRAIN, "montant_reel").distinct(), target
        )

    export_closing_pack = partial(
        export_close, marts.read(VARIANCE_MART), target_dir, month
    )
    closing_pack, alerts_df, (published, forecast) = run_in_parallel(
        spark,
        [
            export_closing_pack,
            partial(store_alerts, marts, target.reports),
            publish_and_forecast,
        ],
    )
    outputs = {
        "close": closing_pack,
        "alerts": alerts_df,
        "published": published,
        "forecast": forecast,
    }
    combined = union_all(
        df.withColumn("delivery", F.lit(name)) for name, df in outputs.items()
    )
    summary = combined.groupBy(
        "delivery", format_year_month("periode").alias("mois")
    ).agg(F.count("*").alias("row_count"), total("ecart").alias("ecart_total"))
    return target.reports.replace(
        "deliveries", summary, closing_month=month, as_of=as_of.isoformat()
    )


def marts_to_deliveries_run(
    spark: SparkSession,
    data_dir: str,
    month: str = "2026-08",
    as_of: date = date(2026, 9, 2),
    salt: str = TEST_SALT,
) -> DataFrame:
    """Build the marts, then generate the closing pack, alerts, published data and forecast from the marts only."""
    lake = Lake.temporary(spark)
    build_marts(*stage_sources(Sources(spark, data_dir), lake, salt), lake.marts)
    return deliver(spark, lake.marts.root, Lake.temporary(spark).root, month, as_of)
