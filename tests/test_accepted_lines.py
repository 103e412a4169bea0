"""Tests for parsing legacy lines that passed contract validation. All data is synthetic."""

from itertools import product

from closebook.plans.migration.lines import parse_lines
from tests.support.datasets import assert_same_rows


def test_accepted_lines_parse_identically_without_revalidation(spark, capsys):
    dates = (
        "29/02/2024",
        "29/02/2025",
        "31/04/2024",
        "01/01/0000",
        "01/01/0001",
        "10/10/1582",
        "31/12/9999",
    )
    amounts = (
        "0,00",
        "-0,05",
        "007,50",
        "9" * 16 + ",99",
        "9" * 17 + ",00",
        "0" * 50 + "1,00",
        "9" * 50 + ",00",
    )
    centres = ("CC01", "\tCC2 ", "", " ", "CC9")
    rows = [
        (day, centre, *[amount] * 3)
        for day, centre, amount in product(dates, centres, amounts)
    ]
    lines_df = spark.createDataFrame(
        rows, "dtpce string, cdcc string, mtht string, mttva string, mtttc string"
    )
    parsed_df = parse_lines(lines_df, accepted=True)
    assert_same_rows(parsed_df, parse_lines(lines_df).collect())
    labels = ("Ventes", "Marketing", "Non affecté", "Non affecté", None)
    assert_same_rows(
        parsed_df.select("cdcc", "centre_libelle").distinct(), zip(centres, labels)
    )
    parsed_df.explain()
    assert "RLIKE" not in capsys.readouterr().out
