"""Data quality checks on unprocessed sources: duplicate keys, orphan keys and row-level invariants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import TOTAL_TYPE
from closebook.operators import documents
from closebook.operators.comparison import diff_results
from closebook.operators.reshape import aggregate_rows, union_all
from closebook.operators.skew import repartition_if_small
from closebook.sources.flows import EVENTS, LEGACY_AMOUNT_PATTERN
from closebook.sources.tables import Sources

# Table -> {foreign key column: parent table}. Each key references the parent's first column.
FOREIGN_KEYS = {
    "crm_vente": {
        "centre_cout_id": "fin_centre",
        "compte_id": "fin_compte",
        "client_id": "crm_client",
        "produit_id": "crm_produit",
    },
    "fin_budget": {
        "centre_cout_id": "fin_centre",
        "compte_id": "fin_compte",
        "version_id": "fin_version",
    },
    "fin_forecast": {"centre_cout_id": "fin_centre", "compte_id": "fin_compte"},
    "fin_centre": {"centre_parent_id": "fin_centre"},
}
# Keys expected to be unique in each source export.
UNIQUE_KEYS = {
    "fin_budget": {
        "budget_id": ["budget_id"],
        "budget_grain": ["periode", "centre_cout_id", "compte_id", "version_id"],
    },
    "fin_forecast": {
        "forecast_id": ["forecast_id"],
        "forecast_grain": [
            "periode_cible",
            "date_revision",
            "centre_cout_id",
            "compte_id",
        ],
    },
    "erp_ligne": {"erp_document": ["cdsoc", "numpce"]},
}


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in the fact tables and cost centre hierarchy that have no matching dimension row."""
    sources = Sources(spark, data_dir)

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = [
            f"'{column}', '{parent}', {column}"
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, parent, orphan_id)"
        return sources.table(table).selectExpr(f"'{table}' AS table_name", stack_expr)

    def select_parent_keys(parent: str) -> DataFrame:
        parent_df = sources.table(parent)
        return parent_df.selectExpr(
            f"'{parent}' AS parent", f"{parent_df.columns[0]} AS orphan_id"
        )

    referenced_keys = (
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .filter("orphan_id IS NOT NULL")
        .groupBy("table_name", "column_name", "parent", "orphan_id")
        .agg(F.expr("count(*) AS row_count"))
    )
    parents = sorted(
        {parent for keys in FOREIGN_KEYS.values() for parent in keys.values()}
    )
    orphans = referenced_keys.join(
        union_all(map(select_parent_keys, parents)), ["parent", "orphan_id"], "anti"
    )
    return orphans.select("table_name", "column_name", "orphan_id", "row_count")


def find_duplicate_keys(df: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """Return the duplicated values of each named key; ``distinct_rows`` of 1 indicates exact duplicates."""
    separator = ", '|', "
    stack_args = [
        f"'{name}', concat({separator.join(columns)})" for name, columns in keys.items()
    ]
    return (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (check_name, key_value)",
            "copies",
        )
        .filter("key_value IS NOT NULL")
        .groupBy("check_name", "key_value")
        .agg(F.expr("sum(copies) AS row_count"), F.expr("count(*) AS distinct_rows"))
        .filter("row_count > 1")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the source exports, distinguishing exact duplicates from conflicting rows."""
    sources = Sources(spark, data_dir)
    return union_all(
        find_duplicate_keys(sources.table(table), keys)
        for table, keys in UNIQUE_KEYS.items()
    )


def double_entered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales that are identical except for their ID, with the amount by which they overstate actuals."""
    sales = Sources(spark, data_dir).sales()
    grouped_sales = sales.groupBy(
        *(name for name in sales.columns if name != "vente_id")
    ).agg(
        F.expr("count(*) AS entries"),
        F.expr("min(vente_id) AS first_vente_id"),
        F.expr("max(vente_id) AS last_vente_id"),
    )
    return grouped_sales.filter("entries > 1").selectExpr(
        "*", f"CAST(montant_reel * (entries - 1) AS {TOTAL_TYPE}) AS excess"
    )


def count_rule_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Count the rows violating each named SQL condition in one pass. A null result counts as a violation."""
    aggregates = {
        rule: {
            "checked": "count(*)",
            "violations": f"count_if(({condition}) IS NOT TRUE)",
        }
        for rule, condition in rules.items()
    }
    return aggregate_rows(df, "rule", aggregates).selectExpr(
        "*", "violations = 0 AS holds"
    )


def source_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of source invariants, such as positive amounts, valid ID ranges and messages on errors."""
    sources = Sources(spark, data_dir)
    sales = sources.table("crm_vente")
    sales_with_max_ids = sales.withColumns(
        {
            "last_client": sources.table("crm_client").agg(F.max("client_id")).scalar(),
            "last_product": sources.table("crm_produit")
            .agg(F.max("produit_id"))
            .scalar(),
        }
    )
    sales_rules = {
        "vente_positive": "montant_reel > 0",
        "vente_complete": " AND ".join(
            f"{column} IS NOT NULL" for column in sales.columns
        ),
        "vente_client_range": "client_id BETWEEN 1 AND last_client",
        "vente_produit_range": "produit_id BETWEEN 1 AND last_product",
    }
    parseable_lines = sources.table("erp_ligne").filter(
        F.col("mtht").rlike(rf"^{LEGACY_AMOUNT_PATTERN}\z")
    )
    # Drop non-object documents with explode: Spark would push a filter down and evaluate the check twice.
    message_check = F.explode(F.array_compact(F.array(_has_message_iff_error("doc"))))
    message_results = repartition_if_small(sources.table("app_log")).select(
        message_check.alias("agrees")
    )
    checks = [
        (sales_with_max_ids, sales_rules),
        (sources.table("fin_budget"), {"budget_positive": "montant_budget > 0"}),
        (sources.table("fin_forecast"), {"forecast_positive": "montant_forecast > 0"}),
        (parseable_lines, {"erp_net_not_negative": "mtht NOT RLIKE '^-.*[1-9]'"}),
        (message_results, {"message_only_on_error": "agrees"}),
    ]
    return union_all(count_rule_violations(df, rules) for df, rules in checks)


def _has_message_iff_error(json_column: str) -> Column:
    """Check that an event has a message if and only if it is an error; return null if it is not a JSON object."""
    parsed_event = F.array(
        F.from_json(json_column, "event_type string, message string")
    )
    fast_path_check = F.transform(
        parsed_event,
        lambda event: event.message.isNotNull() == (event.event_type == "error"),
    )[0]

    def check_members(members: Column) -> Column:
        event_types = F.filter(
            F.map_entries(members), lambda member: member.key == "event_type"
        )
        return F.map_contains_key(members, "message") == F.get(
            F.reverse(event_types), 0
        ).value.eqNullSafe("error")

    fallback_check = F.transform(
        F.array(documents.members(json_column)), check_members
    )[0]
    return F.when(
        documents.plainly_valid(json_column, EVENTS.contract), fast_path_check
    ).otherwise(fallback_check)


def account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that actuals and budget share accounts; otherwise every variance would be empty."""
    sources = Sources(spark, data_dir)
    fact_keys = sources.table("crm_vente").selectExpr(
        "compte_id", "centre_cout_id", "true AS sold"
    )
    fact_keys = fact_keys.union(
        sources.table("fin_budget").selectExpr("compte_id", "centre_cout_id", "false")
    )
    accounts = (
        fact_keys.filter("compte_id IS NOT NULL")
        .groupBy("compte_id", "centre_cout_id")
        .agg(F.expr("count_if(sold) AS sales"), F.expr("count_if(NOT sold) AS lines"))
        .groupBy("compte_id")
        .agg(
            F.expr("sum(sales) AS vente_rows"),
            F.expr("sum(lines) AS budget_rows"),
            F.expr("sum(sales) > 0 AND sum(lines) > 0 AS shared"),
            F.expr(
                "count_if(centre_cout_id IS NOT NULL AND sales > 0 AND lines > 0) AS shared_centres"
            ),
        )
    )
    return accounts.withColumn(
        "check_passed", accounts.agg(F.bool_or("shared")).scalar()
    )


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budget and forecast lines as multisets and return the differences."""
    sources = Sources(spark, data_dir)
    budget = sources.table("fin_budget").select(
        "periode", "centre_cout_id", "compte_id", "montant_budget"
    )
    forecast = sources.table("fin_forecast").select(
        "montant_forecast", "compte_id", "centre_cout_id", "periode_cible"
    )
    return diff_results(
        repartition_if_small(budget), repartition_if_small(forecast)
    ).selectExpr(
        "get(texts, 0) AS text_value",
        *(
            f"CAST(get(numbers, {index}) AS {TOTAL_TYPE}) AS number_{index + 1}"
            for index in range(3)
        ),
        "left_count",
        "right_count",
    )
