"""Tests for column functions against hand-computed values and Python's arithmetic and Unicode tables."""

import math
import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from closebook.functions.dates import (
    truncate_to_hour,
    parse_day_first_date,
    parse_iso_date,
    parse_timestamp_ntz,
)
from closebook.functions.money import parse_decimal_comma, rounded_ratio
from closebook.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from closebook.functions.text import fold_to_ascii, normalize_name, pseudonym, strip


@pytest.fixture
def evaluate(spark):
    def apply_to_values(function, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        ).coalesce(1)
        return dict(df.select("x", function("x")).collect())

    return apply_to_values


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_rounds_once_half_away_from_zero(spark, places):
    rng = random.Random(places)
    cents = [
        (49_999, 10_000_000),
        (1, 20),
        (-1, 20),
        (1, -200),
        (1, 20_000),
        (10**21 - 1, 2 * 10**22),
        (10**22, 3),
    ]
    cents += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10 ** rng.randint(1, 14)))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cents],
        "n decimal(28,2), d decimal(28,2)",
    )
    for n, d, rounded in df.select("n", "d", rounded_ratio("n", "d", places)).collect():
        exact = Fraction(n) / Fraction(d) * 10**places
        assert Fraction(rounded) * 10**places == math.floor(
            abs(exact) + Fraction(1, 2)
        ) * (1 if exact > 0 else -1)


def test_rounded_ratio_returns_null_for_zero_denominator(evaluate):
    assert evaluate(
        lambda x: rounded_ratio(x, x, 2), [Decimal(0)], "decimal(18,2)"
    ) == {0: None}


def test_parse_decimal_comma(evaluate):
    expected = {
        "1204,50": Decimal("1204.50"),
        "-0,05": Decimal("-0.05"),
        "7.5": Decimal("7.50"),
        "007": Decimal(7),
    }
    expected |= dict.fromkeys(
        ["", None, "1,234", "+1", " 1", "1,", "1e3", "1\n", "٣", "9" * 17]
    )
    assert evaluate(parse_decimal_comma, expected) == expected


def test_parse_iso_date(evaluate):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29",
            "0000-01-01",
            "2025-1-01",
            "2025-01-01 ",
            "2025-01-01\n",
            "",
            None,
        ]
    )
    assert evaluate(parse_iso_date, expected) == expected


def test_parse_day_first_date(evaluate):
    expected = {"29/02/2024": date(2024, 2, 29), "1/3/2024": date(2024, 3, 1)}
    expected |= dict.fromkeys(
        ["31/02/2024", "00/00/0000", "01/01/0000", "01/01/24", "2024-01-01", "", None]
    )
    assert evaluate(parse_day_first_date, expected) == expected


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    expected = {"2025-03-30T02:59:59.999999": datetime(2025, 3, 30, 2)}
    expected |= dict.fromkeys(
        [
            "2025-03-30T24:00:00",
            "2025-03-30T02:00:60",
            "2025-03-30T02:00:00Z",
            "2025-03-30",
        ]
    )
    assert (
        evaluate(lambda x: truncate_to_hour(parse_timestamp_ntz(x)), expected)
        == expected
    )


def test_strip_removes_surrounding_unicode_whitespace(evaluate):
    texts = ["", "  ", " a b ", "\t a\r\n", "a ", "\x1fa"]
    assert evaluate(strip, texts) == {text: text.strip() for text in texts}


def test_ascii_folding_matches_nfkd_for_all_decomposable_characters(evaluate):
    characters = [
        chr(code)
        for code in range(1, sys.maxunicode + 1)
        if code < 0x400 or unicodedata.decomposition(chr(code))
    ]
    texts = [
        "".join(characters[start : start + 100])
        for start in range(0, len(characters), 100)
    ]
    expected = {
        text: "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
        for text in texts
    }
    assert evaluate(fold_to_ascii, texts) == expected


def test_normalize_name_removes_accents_dots_and_legal_forms(evaluate):
    # Synthetic company names.
    expected = {
        "Hélios S.A.S.": "HELIOS",
        "Hélios sarl": "HELIOS",
        "Martin Sauvage": "MARTINUVAGE",
        "Lecœur": "LECUR",
        "Noël et Fils": "NOEL",
        "Noël  et  Fils": "NOEL ET FILS",
        "Ατλας": "",
        None: None,
    }
    assert evaluate(normalize_name, expected) == expected
    whole_word_result = evaluate(
        lambda x: normalize_name(x, whole_words=True), ["Martin Sauvage SA"]
    )
    assert whole_word_result == {"Martin Sauvage SA": "MARTIN SAUVAGE"}


def test_pseudonyms_depend_on_the_salt(evaluate):
    # Synthetic name and salts.
    assert evaluate(lambda x: pseudonym(x, "test-salt"), ["Zoé Martin", None]) == {
        "Zoé Martin": "Salarie_ea99fdbf7f",
        None: None,
    }
    assert (
        evaluate(lambda x: pseudonym(x, "other"), ["Zoé Martin"])["Zoé Martin"]
        != "Salarie_ea99fdbf7f"
    )


def test_tail_probabilities_match_closed_forms_and_tabulated_values(evaluate):
    points = [0.0, 0.3, 1.96, 5.5]
    normal_tails = evaluate(two_sided_normal_tail, points, "double")
    assert normal_tails == pytest.approx(
        {z: math.erfc(z / math.sqrt(2)) for z in points}, rel=1e-10
    )
    chi_square_tails = evaluate(
        lambda x: chi_square_tail(x, F.lit(2)), points, "double"
    )
    assert chi_square_tails == pytest.approx(
        {x: math.exp(-x / 2) for x in points}, rel=1e-10
    )
    tabulated = {0.0: 1, 0.16: 1, 0.8276: 0.5, 1.3581: 0.05, 1.6276: 0.01}
    assert evaluate(kolmogorov_tail, tabulated, "double") == pytest.approx(
        tabulated, rel=1e-3
    )
