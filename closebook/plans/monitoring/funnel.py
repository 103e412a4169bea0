"""Purchase funnel analysis of application sessions, from product view to purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.skew import salted_join
from closebook.plans.controlling.revenue import UNKNOWN_MEMBER
from closebook.plans.ingestion.staging import stage_events
from closebook.scratch import materialize
from closebook.sources.tables import Sources

# SQL conditions for whether a session reached each funnel step or encountered an error.
OUTCOME_CONDITIONS = {
    "viewed": "first_view IS NOT NULL",
    "carted": "first_cart IS NOT NULL",
    "attempted": "first_cart <= last_attempt",
    "purchased": "first_cart <= last_fruitful_attempt",
    "with_error": "failed",
}


def compute_session_outcomes(events: DataFrame) -> DataFrame:
    """Return each session's month, customer and ``OUTCOME_CONDITIONS`` flags from materialized staged events.

    A step is reached if it and all earlier steps occur in order, allowing equal timestamps. It is enough to
    compare the first add-to-cart after a view with the last attempt (for purchases, the last before a success).
    This takes two min/max aggregations and avoids sorting or collecting a session's events.
    """
    timestamped_events = events.filter("event_ts IS NOT NULL")
    sessions = materialize(
        timestamped_events.groupBy("session_id").agg(
            F.expr("min(struct(event_ts, event_id, client_id)) AS opening"),
            F.expr(
                "min(event_ts) FILTER (WHERE event_type = 'view_product') AS first_view"
            ),
            F.expr(
                "max(event_ts) FILTER (WHERE event_type = 'purchase_attempt') AS last_attempt"
            ),
            F.expr(
                "max(event_ts) FILTER (WHERE event_type = 'purchase_success') AS last_success"
            ),
            F.expr("bool_or(event_type = 'error') AS failed"),
        )
    )
    mid_funnel_events = timestamped_events.filter(
        "event_type IN ('add_to_cart', 'purchase_attempt')"
    )
    events_with_bounds = salted_join(
        mid_funnel_events.selectExpr(
            "session_id", "event_ts", "event_type = 'add_to_cart' AS is_cart"
        ),
        sessions.filter("first_view IS NOT NULL").select(
            "session_id", "first_view", "last_success"
        ),
        ["session_id"],
    )
    mid_funnel_times = events_with_bounds.groupBy("session_id").agg(
        F.expr(
            "min(event_ts) FILTER (WHERE is_cart AND event_ts >= first_view) AS first_cart"
        ),
        F.expr(
            "max(event_ts) FILTER (WHERE NOT is_cart AND event_ts <= last_success) AS last_fruitful_attempt"
        ),
    )
    return sessions.join(mid_funnel_times, "session_id", "left").selectExpr(
        "session_id",
        "trunc(date(opening.event_ts), 'month') AS periode",
        "opening.client_id",
        *(
            f"({condition}) IS TRUE AS {name}"
            for name, condition in OUTCOME_CONDITIONS.items()
        ),
    )


def build_funnel(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Count sessions in total and per outcome, by the month and customer segment of their first event."""
    counts = (F.expr(f"count_if({name}) AS {name}") for name in OUTCOME_CONDITIONS)
    per_customer = (
        compute_session_outcomes(events)
        .groupBy("periode", "client_id")
        .agg(F.count("*").alias("sessions"), *counts)
    )
    segmented = per_customer.join(
        customers.select("client_id", "segment"), "client_id", "left"
    )
    sums = (F.sum(name).alias(name) for name in ("sessions", *OUTCOME_CONDITIONS))
    return (
        segmented.fillna(UNKNOWN_MEMBER, ["segment"])
        .groupBy("periode", "segment")
        .agg(*sums)
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view-to-purchase funnel by month and customer segment to show where sessions drop off."""
    return build_funnel(
        materialize(stage_events(spark, data_dir)),
        Sources(spark, data_dir).table("crm_client"),
    )
