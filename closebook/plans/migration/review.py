"""Manual review of customer matches: apply decisions to the crosswalk and evaluate match thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.name_score import round_score
from closebook.operators.name_search import MATCH_THRESHOLD
from closebook.operators.skew import salted_join
from closebook.plans.migration.matching import (
    load_customer_tables,
    near_misses,
    reconcile,
    with_match_metrics,
)
from closebook.scratch import materialize

DECISIONS_TABLE = "client_decisions"
DECISION_SCHEMA = "cdcli string, client_id bigint"
# Column that preserves the automatic match in a corrected crosswalk.
PROPOSED_ID = "proposed_id"
MANUAL_REVIEW_METHOD = "revue"


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with the header ``cdcli,client_id``, where an empty id says that the code is no CRM customer.

    A wrong header or an unreadable line fails the job, since it would otherwise pass for that answer.
    """
    return spark.read.csv(
        path, DECISION_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def apply_decisions(
    reconciliation: DataFrame, decisions: DataFrame, master: DataFrame
) -> DataFrame:
    """Let ``decisions`` (cdcli, client_id) overrule the matching. A null id says that the code is no CRM customer.

    Adds ``proposed_id``, which the matching had found, and ``decision``:

    * 'confirmed': the decision agrees with the matching, and nothing changes.
    * 'added', 'corrected' or 'removed': the code gains, changes or loses its customer. Its ``methode``
      becomes 'revue', and its score 100, or 0 without a customer.
    * 'conflicting' or 'unknown_customer': the code has differing decisions, or one for an id that ``master``
      lacks. The matching stands.
    * null: nobody decided.

    A repeated decision counts once, and one for a code that isn't in ``reconciliation`` has no effect.
    """
    decisions_by_code = decisions.groupBy("cdcli").agg(
        F.expr("max(client_id) AS decided_id"),
        F.expr("min(struct(client_id)) != max(struct(client_id)) AS conflicting"),
    )
    master_ids = master.selectExpr(
        "client_id AS decided_id", "true AS known"
    ).distinct()
    flagged_decisions = salted_join(
        decisions_by_code, master_ids, ["decided_id"], "left"
    )
    decision_sql = """CASE
        WHEN conflicting IS NULL THEN NULL
        WHEN conflicting THEN 'conflicting'
        WHEN decided_id <=> client_id THEN 'confirmed'
        WHEN decided_id IS NULL THEN 'removed'
        WHEN known IS NULL THEN 'unknown_customer'
        WHEN client_id IS NULL THEN 'added'
        ELSE 'corrected' END"""
    classified = reconciliation.join(flagged_decisions, "cdcli", "left").selectExpr(
        "*", f"client_id AS {PROPOSED_ID}", f"{decision_sql} AS decision"
    )
    overrides = {
        "client_id": "decided_id",
        "methode": f"'{MANUAL_REVIEW_METHOD}'",
        "score": "IF(decided_id IS NULL, 0D, 100D)",
    }
    is_overridden = "decision IN ('added', 'corrected', 'removed')"
    corrected = classified.withColumns(
        {
            name: F.expr(f"IF({is_overridden}, {new_value}, {name})")
            for name, new_value in overrides.items()
        }
    )
    return corrected.select(*reconciliation.columns, PROPOSED_ID, "decision")


def compute_threshold_curve(predictions: DataFrame) -> DataFrame:
    """Compute the metrics of ``evaluate_matching`` at each integer threshold from 1 to 100.

    ``predictions`` holds each reviewed code's best ``client_id`` and ``score``, with no threshold applied, and
    the ground truth in ``client_crm_id``. Codes are pre-aggregated by the highest threshold they meet, so all
    thresholds are evaluated in a single pass. Empty input returns no rows.
    """
    max_threshold = F.when(F.col("client_id").isNotNull(), F.floor(round_score()))
    score_buckets = predictions.groupBy(
        F.coalesce(max_threshold, F.lit(0)).alias("level")
    ).agg(
        F.expr("count_if(client_id = client_crm_id) AS right_ones"),
        F.expr("count_if(client_id IS DISTINCT FROM client_crm_id) AS wrong_ones"),
        F.expr("count(client_crm_id) AS findable"),
    )
    confusion_counts = (
        score_buckets.withColumn("threshold", F.expr("explode(sequence(1, 100))"))
        .groupBy("threshold")
        .agg(
            F.expr("sum(IF(level >= threshold, right_ones, 0)) AS tp"),
            F.expr("sum(IF(level >= threshold, wrong_ones, 0)) AS fp"),
            F.expr("sum(IF(level < threshold, findable, 0)) AS fn"),
        )
    )
    return with_match_metrics(confusion_counts).withColumn(
        "in_use", F.col("threshold") == MATCH_THRESHOLD
    )


def reviewed_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the crosswalk using the manually reviewed codes, and report the outcome of each decision."""
    legacy, master = load_customer_tables(spark, data_dir)
    decisions = legacy.filter("revu").selectExpr("cdcli", "client_crm_id AS client_id")
    crosswalk = reconcile(legacy, master).select(
        "cdcli", "client_id", "methode", "score"
    )
    return apply_decisions(crosswalk, decisions, master)


def match_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each name score threshold on the manually reviewed codes."""
    legacy, master = load_customer_tables(spark, data_dir)
    reviewed = materialize(reconcile(legacy.filter("revu"), master))
    nearest = near_misses(reviewed, master).selectExpr(
        "cdcli", "nearest_client_id", "score AS nearest_score"
    )
    predictions = reviewed.join(nearest, "cdcli", "left").selectExpr(
        "coalesce(client_id, nearest_client_id) AS client_id",
        "coalesce(nearest_score, score) AS score",
        "client_crm_id",
    )
    return compute_threshold_curve(predictions).orderBy("threshold")
