"""Dead-letter replay for legacy lines rejected only because of their formatting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import parse_day_first_date
from closebook.functions.money import parse_decimal_comma
from closebook.plans.ingestion.bronze import ingest_flow
from closebook.plans.ingestion.exports import stored_side
from closebook.sources.bronze import (
    ACCEPTED,
    REJECTED,
    RUN_TIMESTAMP_FORMAT,
    BronzeStore,
    utc_now,
)
from closebook.sources.flows import LEGACY_LINES
from closebook.sources.lake import Lake
from closebook.sources.tables import TEST_SALT, Sources

AMOUNT_FIELDS = ("mtht", "mttva", "mtttc")


def normalize_formats(lines: DataFrame) -> DataFrame:
    """Normalize dates to DD/MM/YYYY and amounts to two decimal places with a decimal comma.

    Unparseable values are left unchanged, never imputed.
    """

    def normalize_amount(name: str) -> Column:
        integer_part, fractional_part = (
            F.regexp_extract(name, r"^(-?\d+)[,.]?(\d*)", group) for group in (1, 2)
        )
        return F.when(
            parse_decimal_comma(name).isNotNull(),
            F.concat_ws(",", integer_part, F.rpad(fractional_part, 2, "0")),
        )

    normalized_columns = {name: normalize_amount(name) for name in AMOUNT_FIELDS}
    normalized_columns["dtpce"] = F.when(
        parse_day_first_date("dtpce").isNotNull(),
        F.regexp_replace("dtpce", r"\b(?=\d/)", "0"),
    )
    return lines.withColumns(
        {name: F.coalesce(value, name) for name, value in normalized_columns.items()}
    )


def replay_rejects(bronze: BronzeStore, run_ts: str, replay_ts: str) -> DataFrame:
    """Write a complete new run at ``replay_ts`` from a run's accepted lines and its normalized rejects.

    The same contract applies, so lines that still violate it are rejected again. The original run is not
    modified. If interrupted, retry with the same timestamps. Returns each previously rejected line in
    normalized form, with its original and new rejection reasons and a ``recovered`` flag.
    """
    if bronze.run(LEGACY_LINES, run_ts) is None:
        raise FileNotFoundError(
            f"{LEGACY_LINES.name} has no completed run {run_ts} under {bronze.root}"
        )
    if replay_ts <= run_ts:
        raise ValueError(
            f"A replay must be stamped later than its run, got {replay_ts} for {run_ts}"
        )
    accepted_df = stored_side(bronze, LEGACY_LINES, run_ts, ACCEPTED).drop(
        "motif_rejet"
    )
    normalized_rejects = normalize_formats(
        stored_side(bronze, LEGACY_LINES, run_ts, REJECTED)
    )
    lines = accepted_df.union(normalized_rejects.drop("motif_rejet"))
    bronze.write_run(
        LEGACY_LINES, replay_ts, lines, LEGACY_LINES.payload(), LEGACY_LINES.reason()
    )
    validation_columns = {
        "motif_rejet": LEGACY_LINES.reason(),
        "recovered": LEGACY_LINES.conforms(),
    }
    return normalized_rejects.withColumnRenamed(
        "motif_rejet", "motif_initial"
    ).withColumns(validation_columns)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the legacy lines, normalize and replay the rejects, and report which were recovered."""
    bronze = Lake.temporary(spark).bronze
    now = utc_now()
    run_ts, replay_ts = (
        timestamp.strftime(RUN_TIMESTAMP_FORMAT)
        for timestamp in (now, now + timedelta(seconds=1))
    )
    ingest_flow(
        Sources(spark, data_dir).table("erp_ligne"),
        LEGACY_LINES,
        bronze,
        TEST_SALT,
        run_ts,
    )
    return replay_rejects(bronze, run_ts, replay_ts)
