"""Row- and column-level access control for the variance mart, and an audit to verify it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import TOTAL_TYPE
from closebook.operators.policies import AccessDenied, AccessPolicy, Grant
from closebook.operators.reshape import union_all
from closebook.plans.controlling.variance import budget_variance
from closebook.scratch import materialize
from closebook.session import run_in_parallel
from closebook.sources.store import TableStore

AMOUNT_COLUMNS = frozenset({"montant_reel", "montant_budget", "ecart"})
VARIANCE_POLICY = AccessPolicy(
    protected=AMOUNT_COLUMNS,
    grants={
        "finance-viewer": Grant("true", AMOUNT_COLUMNS),
        "direction-viewer": Grant("true", AMOUNT_COLUMNS),
        "pdg-viewer": Grant("true", AMOUNT_COLUMNS),
        "audit-viewer": Grant(
            "periode BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'"
        ),
        "rh-viewer": Grant(),
    },
)
# These profiles must never have access to amount columns, regardless of the policy.
DENIED_PROFILES = ("rh-viewer",)


def build_profile_datasets(
    variance_df: DataFrame, policy: AccessPolicy = VARIANCE_POLICY
) -> dict[str, DataFrame]:
    """Return one dataset per profile, restricted to its granted rows and columns."""
    return {profile: policy.view(variance_df, profile) for profile in policy.grants}


def write_profile_datasets(
    variance_df: DataFrame, store: TableStore, policy: AccessPolicy = VARIANCE_POLICY
) -> None:
    """Write each profile's dataset to a separate folder so storage permissions can be set per profile."""
    datasets = build_profile_datasets(variance_df, policy).items()
    run_in_parallel(
        store.spark,
        (
            partial(store.supersede, profile.replace("-", "_"), df)
            for profile, df in datasets
        ),
    )


def audit_access(
    variance_df: DataFrame, policy: AccessPolicy = VARIANCE_POLICY
) -> DataFrame:
    """Query the mart as each profile and report its visible row count and total amount, or the access denial.

    Raises RuntimeError if a profile in ``DENIED_PROFILES`` can read an amount column.
    """
    for profile in DENIED_PROFILES:
        if exposed_columns := sorted(
            AMOUNT_COLUMNS.intersection(policy.view(variance_df, profile).columns)
        ):
            raise RuntimeError(
                f"The policy lets {profile} read {', '.join(exposed_columns)}"
            )

    def audit_profile(profile: str) -> DataFrame:
        try:
            visible_df, is_denied = (
                policy.select(variance_df, profile, "montant_reel"),
                False,
            )
        except AccessDenied:
            visible_df, is_denied = policy.view(variance_df, profile), True
        return visible_df.selectExpr(
            f"'{profile}' AS profile",
            "count(*) AS lignes_visibles",
            f"{is_denied} AS refused",
            f"CAST({'NULL' if is_denied else 'sum(montant_reel)'} AS {TOTAL_TYPE}) AS montant_visible",
        )

    return union_all(map(audit_profile, policy.grants))


def governed_variance_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the datasets of all profiles, with nulls in the columns a profile cannot access."""
    variance_df = materialize(budget_variance(spark, data_dir))
    views = (
        view.withColumn("profile", F.lit(profile))
        for profile, view in build_profile_datasets(variance_df).items()
    )
    combined_df = union_all(views)
    return combined_df.select("profile", *variance_df.columns)


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the access policy by querying the variance mart as each profile."""
    return audit_access(materialize(budget_variance(spark, data_dir)))
