"""Example-based tests for manual review decisions and the threshold curve. Codes and customers are synthetic."""

import pytest

from closebook.plans.migration.review import (
    DECISION_SCHEMA,
    apply_decisions,
    read_decisions,
    compute_threshold_curve,
)
from tests.support.datasets import assert_same_rows


def test_each_decision_type_produces_expected_outcome(spark):
    matched = (1, "nom", 90.0)
    unmatched = (None, None, 0.0)
    cases = {
        "untouched": (matched, [], matched, None),
        "agreed twice": (matched, [1, 1], matched, "confirmed"),
        "stranger": (unmatched, [None], unmatched, "confirmed"),
        "found": (unmatched, [2**40], (2**40, "revue", 100.0), "added"),
        "homonym": (matched, [2], (2, "revue", 100.0), "corrected"),
        "lookalike": (matched, [None, None], (None, "revue", 0.0), "removed"),
        "two answers": (matched, [1, 2], matched, "conflicting"),
        "one or none": (unmatched, [2, None], unmatched, "conflicting"),
        "mistyped": (matched, [99], matched, "unknown_customer"),
    }
    crosswalk = [(code, *before) for code, (before, *_) in cases.items()]
    decisions = [
        (code, key) for code, (_, keys, *_) in cases.items() for key in keys
    ] + [("unlisted", 1), (None, 2)]
    corrected_df = apply_decisions(
        spark.createDataFrame(
            crosswalk, "cdcli string, client_id bigint, methode string, score double"
        ),
        spark.createDataFrame(decisions, DECISION_SCHEMA),
        spark.createDataFrame(zip([1, 2, 2, 2**40, None]), "client_id bigint"),
    )
    assert_same_rows(
        corrected_df,
        [
            (code, *after, before[0], outcome)
            for code, (before, _, after, outcome) in cases.items()
        ],
    )


@pytest.mark.parametrize(
    "text",
    ["cdcli,client_id\n00007,1O", "client_id,cdcli\n1,00007", "cdcli,client_id\n00007"],
)
def test_read_decisions_rejects_malformed_csv(spark, tmp_path, text):
    (csv_path := tmp_path / "decisions.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_decisions(spark, str(csv_path)).collect()


def test_threshold_curve_counts_predictions_whose_rounded_score_meets_threshold(spark):
    predictions = [
        (1, 100.0, 1),
        (2, 85 - 1e-9, 2),
        (3, 84.9, 4),
        (5, 70.0, None),
        (None, 0.0, 6),
        (None, 0.0, None),
    ]
    curve_df = compute_threshold_curve(
        spark.createDataFrame(
            predictions, "client_id bigint, score double, client_crm_id bigint"
        )
    )
    confusion_counts = {
        row.threshold: (row.tp, row.fp, row.fn) for row in curve_df.collect()
    }
    expected = {
        70: (2, 2, 1),
        71: (2, 1, 1),
        84: (2, 1, 1),
        85: (2, 0, 2),
        86: (1, 0, 3),
        100: (1, 0, 3),
    }
    assert len(confusion_counts) == 100 and expected.items() <= confusion_counts.items()
