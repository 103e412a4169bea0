"""Data quality profiling and source line lookups on the raw legacy export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import parse_day_first_date
from closebook.functions.text import strip
from closebook.operators.skew import prefilter, salted_join
from closebook.scratch import materialize_measured
from closebook.sources.tables import Sources

SEARCH_KINDS = ("numpce", "cdcli")


def erp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export per company: blank cost centres, invalid dates, code formats and the catch-all account."""
    lines = Sources(spark, data_dir).table("erp_ligne")
    quality_flags = {
        "blank_centre": F.coalesce(strip("cdcc"), F.lit("")) == "",
        "broken_date": parse_day_first_date("dtpce").isNull()
        | F.expr("length(dtpce) != 10"),
        "numeric_code": F.col("cdcli").rlike(r"^\d{5}\z"),
        "prefixed_code": F.col("cdcli").rlike(r"^CLI\d+\z"),
        "blank_flag": F.expr("coalesce(flgano, '') = ''"),
    }
    company_stats = (
        lines.withColumns(quality_flags)
        .groupBy("cdsoc")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT cdcli) AS customer_codes"),
            *(
                F.expr(f"count_if({flag}) / count(*) AS {flag}_share")
                for flag in quality_flags
            ),
        )
    )
    top_accounts = (
        lines.filter("cdcpt IS NOT NULL")
        .groupBy("cdsoc", "cdcpt")
        .count()
        .groupBy("cdsoc")
        .agg(
            F.expr("min_by(cdcpt, struct(-count, cdcpt)) AS top_account"),
            F.expr("max(count) AS top_count"),
        )
    )
    return company_stats.join(top_accounts, "cdsoc", "left").selectExpr(
        "* EXCEPT (top_count)",
        "coalesce(top_count, 0) / line_count AS top_account_share",
    )


def look_up_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the unmodified lines matching each (kind, search_value) request.

    ``kind`` is 'numpce' or 'cdcli'. An unmatched request produces one row with ``found`` set to false.
    """
    lookup_keys, metrics = materialize_measured(
        requests.select("kind", "search_value"), requests="count(*)"
    )
    key_value_args = ", ".join(f"'{kind}', {kind}" for kind in SEARCH_KINDS)
    keyed_lines = lines.selectExpr(
        f"stack({len(SEARCH_KINDS)}, {key_value_args}) AS (kind, search_value)", "*"
    )
    return join_requests_to_lines(
        prefilter(
            keyed_lines.filter("search_value IS NOT NULL"),
            lookup_keys,
            metrics["requests"],
        ),
        lookup_keys,
    )


def join_requests_to_lines(keyed_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Join lines to requests on (kind, search_value), keeping unmatched requests with ``found`` set to false."""
    flagged_lines = keyed_lines.selectExpr("true AS found", "*")
    return salted_join(
        flagged_lines, requests, ["kind", "search_value"], "right"
    ).fillna(False, ["found"])
