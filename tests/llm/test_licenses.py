"""Tests for license scanning, using synthetic texts."""

import random
import re

import pytest

from closebook.llm.license_templates import TEMPLATES, LicenseTemplate
from closebook.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_colliding_columns,
    tokenize_words,
)


def test_finds_all_phrase_occurrences(spark):
    phrases = ["a b c", "a a", "c", "b a b a"]
    rng = random.Random(5)
    fragments = ["a ", "A,", "b-", "c\n", "é ", "\u212a "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    scanned_df = scan_licenses(
        documents(spark, texts),
        [LicenseTemplate(phrase, "{{%s}}" % phrase) for phrase in phrases],
    )
    for row in collect_sorted_by_id(scanned_df):
        words = tokenize_words(row.text)
        expected = [
            (i, p)
            for i in range(len(words))
            for p in phrases
            if words[i : i + len(p.split())] == p.split()
        ]
        assert (row.n_words, [(match.start, match.label) for match in row.matches]) == (
            len(words),
            expected,
        )


def test_each_template_matches_only_its_own_label(spark):
    scanned_df = scan_licenses(
        documents(
            spark,
            [
                f"{generate_text(30)} {template.text} {generate_text(30)}"
                for template in TEMPLATES
            ],
        )
    )
    assert [(row.labels, row.score) for row in collect_sorted_by_id(scanned_df)] == [
        ([template.label], 1.0) for template in TEMPLATES
    ]
    assert not re.search("Join|Exchange|Python", get_executed_plan(scanned_df))


def test_detects_common_short_notices(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "Apache License 2.0": "apache-2",
        "CC BY-ND 4.0": "cc-by-nd",
        "(CC BY 3.0)": "cc-by",
    }
    assert {
        row.text: row.labels[0]
        for row in scan_licenses(documents(spark, notices)).collect()
    } == notices


def test_tolerates_rewording_only_outside_key_phrases(spark):
    notice = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    notice += ", either version 3"
    texts = [
        notice.replace("as published", "as it was issued"),
        notice.removeprefix("under the terms of the "),
        notice.replace("version 3", "version 9"),
        notice.replace("General Public", "Public General"),
        notice.replace("either", generate_text(20)),
        f"GNU General Public License {generate_text(8)} version 3",
    ]
    results = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [row.labels for row in results] == [["gpl-3"], ["gpl-3"], [], [], [], []]
    assert 0.6 <= results[0].score < 1


def test_handles_null_empty_duplicate_and_long_texts(spark):
    long_text = f"{generate_text(100_000)} {'CC BY-NC ' * 20_000}"
    rows = [
        (None, None),
        (1, ""),
        (2, "under the MIT license"),
        (2, "under the MIT license"),
        (3, long_text),
    ]
    scanned_df = scan_licenses(
        with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    )
    results = (
        scanned_df.filter("score >= 0")
        .selectExpr("doc_id", "n_words", "size(matches)", "score", "label")
        .collect()
    )
    assert [tuple(row) for row in results] == [
        (None, 0, 0, 0.0, "mine"),
        (1, 0, 0, 0.0, "mine"),
        *[(2, 4, 1, 1.0, "mine")] * 2,
        (3, 160_000, 20_000, 1.0, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, []), [LicenseTemplate("vague", "some words")])
