"""Build the star schema: ten typed staging views, then six dimensions and five fact tables."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.money import TOTAL_TYPE
from closebook.operators.reshape import union_all
from closebook.operators.skew import repartition_if_small
from closebook.operators.variance import monthly_actuals, variance
from closebook.plans.ingestion.bronze import land
from closebook.plans.ingestion.staging import stage_accepted, stage_raw
from closebook.plans.migration.customers import (
    RECONCILIATION_TABLE,
    build_golden_records,
    store_reconciliation,
)
from closebook.plans.migration.lines import (
    MIGRATED_LINES_TABLE,
    filter_loadable_lines,
    migrate_lines,
)
from closebook.plans.warehouse.marts import (
    allocate_unassigned,
    build_date_dimension,
    unify_sales,
    with_unassigned_member,
)
from closebook.scratch import materialize
from closebook.session import run_in_parallel
from closebook.sources.bronze import new_run_timestamp
from closebook.sources.flows import FLOWS, LEGACY_LINES, Flow
from closebook.sources.lake import Lake
from closebook.sources.store import TableStore
from closebook.sources.tables import TEST_SALT, Sources

Tables = Mapping[str, DataFrame]

# Flows staged from their raw tables. Legacy lines are staged from the migration output instead.
LANDED_FLOWS = tuple(flow for flow in FLOWS if flow is not LEGACY_LINES)
# Marts that persist a staging view unchanged.
PASSTHROUGH_MARTS = {
    "dim_produit": "crm_produit",
    "dim_compte": "fin_compte",
    "dim_version_budget": "fin_version",
    "fct_budget": "fin_budget",
    "fct_forecast": "fin_forecast",
}
# Staging views read by both the marts and the data tests.
SHARED_VIEWS = tuple(flow.table for flow in LANDED_FLOWS if not flow.document)
# Date columns used to partition marts by month, enabling partition pruning.
MART_PARTITION_DATE_COLUMNS = {
    "fct_ventes_reel": "date_vente",
    "fct_budget": "periode",
    "fct_forecast": "periode_cible",
    "fct_ecarts_reel_budget": "periode",
}
# Fact tables with one row per source record, consisting mostly of IDs and amounts.
COMPACT_MARTS = ("fct_ventes_reel", "fct_budget", "fct_forecast")
# Amount column summed for each fact table's control total.
CONTROL_TOTAL_COLUMNS = {
    "fct_budget": "montant_budget",
    "fct_forecast": "montant_forecast",
    "fct_ventes_reel": "montant_reel",
    "fct_ecarts_reel_budget": "ecart",
    "fct_allocation_couts": "montant_alloue",
}


def write_mart(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a mart using its configured storage layout and return the stored table."""
    return store.replace(
        name, rows, MART_PARTITION_DATE_COLUMNS.get(name), name in COMPACT_MARTS
    )


def read_landed_views(lake: Lake) -> Tables:
    """Return staging views over the stored raw tables, keyed by source table name."""
    return {
        flow.table: stage_raw(lake.raw.read(flow.raw_table), flow)
        for flow in LANDED_FLOWS
    }


def materialize_landed_views(
    lake: Lake, shared_views: Collection[str] = SHARED_VIEWS
) -> Tables:
    """Return the landed staging views, materializing ``shared_views`` so they are parsed only once.

    Pass-through views are written directly as their marts; the others go to the scratch directory.
    """
    views = read_landed_views(lake)
    mart_by_view = {view: mart for mart, view in PASSTHROUGH_MARTS.items()}

    def materialize_view(view: str) -> DataFrame:
        if view in mart_by_view:
            return write_mart(lake.marts, mart_by_view[view], views[view])
        return materialize(views[view], packed=True)

    return {
        **views,
        **dict(
            zip(
                shared_views,
                run_in_parallel(
                    lake.spark,
                    (partial(materialize_view, view) for view in shared_views),
                ),
            )
        ),
    }


def build_staging_views(lake: Lake, landed: Tables | None = None) -> Tables:
    """Return all ten staging views: the ``landed`` views plus the view over the migrated legacy lines."""
    legacy_sales = filter_loadable_lines(lake.migration.read(MIGRATED_LINES_TABLE))
    return {**(landed or read_landed_views(lake)), LEGACY_LINES.table: legacy_sales}


def stage_sources(sources: Sources, lake: Lake, salt: str) -> tuple[Tables, DataFrame]:
    """Build the staging views directly from the sources and return them with their reconciliation table.

    This avoids the JSON round trip when no bronze history is needed.
    """
    reconciliation = store_reconciliation(
        lake, sources.table("erp_client"), sources.table("crm_client")
    )
    views = {
        flow.table: stage_accepted(
            flow.pseudonymize(sources.accepted(flow), salt), flow
        )
        for flow in LANDED_FLOWS
    }
    unvalidated_lines = sources.table(LEGACY_LINES.table)
    legacy_sales = filter_loadable_lines(
        migrate_lines(
            sources.accepted(LEGACY_LINES), reconciliation, unchecked=unvalidated_lines
        )
    )
    return views | {LEGACY_LINES.table: legacy_sales}, reconciliation


def build_marts(
    staging: Tables, reconciliation: DataFrame, store: TableStore, parsed: bool = False
) -> Tables:
    """Overwrite the eleven marts and return the stored tables. Independent marts are built in parallel.

    Set ``parsed`` when the views come from ``materialize_landed_views``, which already wrote the pass-through marts.
    """

    def write_marts(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        def build_mart(name: str) -> DataFrame:
            return write_mart(store, name, builders[name]())

        return dict(
            zip(
                builders,
                run_in_parallel(
                    store.spark, (partial(build_mart, name) for name in builders)
                ),
            )
        )

    centres = staging["fin_centre"]
    accounts = staging["fin_compte"]
    passthrough_marts = {
        mart: staging[view] for mart, view in PASSTHROUGH_MARTS.items()
    }
    marts = passthrough_marts | write_marts(
        fct_ventes_reel=lambda: unify_sales(
            staging["crm_vente"], staging["erp_ligne"], centres, accounts
        ),
        dim_client=lambda: build_golden_records(staging["crm_client"], reconciliation),
        dim_centre_cout=lambda: with_unassigned_member(centres),
        dim_date=lambda: build_date_dimension(store.spark),
        **{
            mart: partial(passthrough_marts.get, mart)
            for mart in passthrough_marts
            if not parsed
        },
    )
    # Both remaining marts need only aggregated sales, so materialize those to scan the sales fact table once.
    actuals = materialize(monthly_actuals(marts["fct_ventes_reel"])).withColumnRenamed(
        "periode", "date_vente"
    )
    return marts | write_marts(
        fct_ecarts_reel_budget=lambda: variance(actuals, marts["fct_budget"]),
        fct_allocation_couts=lambda: allocate_unassigned(
            actuals, marts["dim_centre_cout"]
        ),
    )


def build_warehouse(lake: Lake, staging: Tables, parsed: bool = False) -> Tables:
    """Register the staging views as ``stg_*`` temporary views and build the marts from them."""
    for name, view in staging.items():
        view.createOrReplaceTempView(f"stg_{name}")
    return build_marts(
        staging, lake.migration.read(RECONCILIATION_TABLE), lake.marts, parsed
    )


def load_raw_tables(sources: Sources, lake: Lake, salt: str) -> None:
    """Load the raw tables directly from the sources."""
    run_ts = new_run_timestamp()

    def land_flow(flow: Flow) -> None:
        pseudonymized = flow.pseudonymize(
            repartition_if_small(sources.accepted(flow)), salt
        )
        land(lake, flow, pseudonymized.select(flow.payload().alias("data")), run_ts)

    run_in_parallel(sources.spark, (partial(land_flow, flow) for flow in LANDED_FLOWS))


def migrate_sources(sources: Sources, lake: Lake) -> None:
    """Load the migration tables directly from the sources."""
    reconciliation = store_reconciliation(
        lake, sources.table("erp_client"), sources.table("crm_client")
    )
    accepted_lines = repartition_if_small(sources.accepted(LEGACY_LINES))
    unvalidated_lines = sources.table(LEGACY_LINES.table)
    lake.migration.replace(
        MIGRATED_LINES_TABLE,
        migrate_lines(accepted_lines, reconciliation, unchecked=unvalidated_lines),
    )


def load_without_bronze(
    sources: Sources, lake: Lake, salt: str, shared_views: Collection[str] = ()
) -> Tables:
    """Load the raw and migration tables directly from the sources, without keeping run history.

    Returns the views from ``materialize_landed_views``. Customer matching runs as small sequential steps
    that leave cores idle, so ``shared_views`` are parsed concurrently.
    """

    def load_landed_views() -> Tables:
        load_raw_tables(sources, lake, salt)
        return materialize_landed_views(lake, shared_views)

    _, landed = run_in_parallel(
        sources.spark, [partial(migrate_sources, sources, lake), load_landed_views]
    )
    return landed


def compute_control_totals(marts: Tables) -> DataFrame:
    """Return each mart's row count and, for fact tables, the sum of the control total column."""
    totals = (
        table.selectExpr(
            f"'{name}' AS mart",
            "count(*) AS row_count",
            f"CAST(sum({CONTROL_TOTAL_COLUMNS.get(name, 'NULL')}) AS {TOTAL_TYPE}) AS total",
        )
        for name, table in marts.items()
    )
    return union_all(totals)


def warehouse_build(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Build the star schema from raw and migrated tables; return each mart's row count and control total."""
    lake = Lake.temporary(spark)
    landed = load_without_bronze(
        Sources(spark, data_dir), lake, salt, PASSTHROUGH_MARTS.values()
    )
    return compute_control_totals(
        build_warehouse(lake, build_staging_views(lake, landed), parsed=True)
    )
