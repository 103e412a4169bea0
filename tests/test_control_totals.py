"""Tests that migration control totals avoid redundant computation. All data is synthetic."""

from closebook.plans.migration import lines


def test_hot_key_detection_does_not_reaggregate_lines(spark, awkward, monkeypatch):
    input_files, original_join = [], lines.salted_join
    monkeypatch.setattr(
        lines,
        "salted_join",
        lambda df, *args: input_files.extend(df.inputFiles())
        or original_join(df, *args),
    )
    totals = lines.migration_control_totals(spark, awkward.folder).collect()
    assert [(sum(row.line_count for row in totals),)] == awkward.rows(
        "SELECT count(*) FROM erp_ligne"
    )
    assert input_files and not any("erp_ligne" in path for path in input_files)
