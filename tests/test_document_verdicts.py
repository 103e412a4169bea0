"""Tests for pass/fail document validation. All documents are synthetic, and many are deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from closebook.operators import documents
from closebook.operators.contracts import Contract, Field
from closebook.sources.flows import EVENTS

EVENT = {"timestamp": "t", "event_type": "login", "niveau": "info", "client_id": 7}
EVENT |= {"session_id": "s", "user_agent": "a/1 [b-c] ^&&", "produit_id": 3}


def assert_acceptance_matches_reasons(spark, docs, contract):
    df = spark.createDataFrame(zip(docs), "doc string").coalesce(2)
    results = df.select(
        "doc", documents.conforms("doc", contract), documents.reason("doc", contract)
    ).collect()
    assert not [
        doc for doc, accepted, reason in results if accepted is not (reason is None)
    ]
    assert {accepted for _, accepted, _ in results} == {True, False}


def test_event_is_accepted_iff_it_has_no_reject_reason(spark):
    rng, valid = random.Random(11), json.dumps(EVENT)
    docs = [
        None,
        "",
        "{}",
        "null",
        valid,
        f" {valid}\n",
        valid * 2,
        json.dumps(EVENT, sort_keys=True, indent=1),
    ]
    docs += [
        valid.replace("o", r"\u006f"),
        valid.replace("7", "0.7e1"),
        valid.replace("{", '{"niveau": 1, '),
    ]
    for _ in range(2000):
        chars = list(valid)
        pos = rng.randrange(len(valid) + 1)
        chars[pos : pos + rng.randint(0, 2)] = rng.choice(["", *'{}[]",:\\ \t0-.eé😀'])
        docs.append("".join(chars))
    assert_acceptance_matches_reasons(spark, docs, EVENTS.contract)


def test_validation_matches_parser_for_nulls_signs_and_booleans(spark):
    contract = Contract(
        Field("a", required=False),
        Field("b", nullable=True),
        Field("c", "int"),
        Field("d", "boolean"),
    )
    valid = {"a": "", "b": "", "c": 1, "d": True}
    values = (None, "", "x", -1, 0, 1.0, 1.5, False, [], {})
    variants = [valid | {key: value} for key in "abcde" for value in values]
    variants += [
        {key: value for key, value in valid.items() if key != missing_key}
        for missing_key in valid
    ]
    assert_acceptance_matches_reasons(spark, list(map(json.dumps, variants)), contract)


def test_common_valid_and_invalid_events_skip_parser(spark, monkeypatch):
    monkeypatch.setattr(documents, "reason", lambda *_: F.raise_error("parsed"))
    overrides = [
        {},
        {"niveau": "debug"},
        {"client_id": "7"},
        {"client_id": None},
        {"session_id": ""},
    ]
    docs = [
        *(json.dumps(EVENT | override) for override in overrides),
        json.dumps(EVENT)[:-1],
        "{}",
    ]
    df = spark.createDataFrame(zip(docs), "doc string")
    assert [accepted for (accepted,) in df.select(EVENTS.conforms()).collect()] == [
        True
    ] + [False] * 6
