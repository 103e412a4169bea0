"""Tests for contract validation of typed rows and raw JSON. Documents are synthetic, many deliberately malformed."""

import json
import random

import pytest

from closebook.operators import documents
from closebook.operators.contracts import Contract
from closebook.operators.data_tests import ColumnTests, primary_key_tests, run_tests
from closebook.sources.flows import EVENT_LEVELS, EVENT_TYPES, EVENTS
from tests.support.awkward import event

INVOICE_JSON_SCHEMA = {
    "title": "invoice",
    "type": "object",
    "additionalProperties": False,
    "required": ["id", "code", "amount", "parent"],
    "properties": {
        "id": {"type": "integer", "minimum": 1},
        "code": {"type": "string", "pattern": r"^F\d{2}$"},
        "amount": {"type": "number", "exclusiveMinimum": 0},
        "parent": {"type": ["integer", "null"]},
        "state": {"type": "string", "enum": ["payée", "l'avoir"]},
        "note": {"type": "string", "minLength": 2, "pattern": "x"},
    },
}
VALID_INVOICE = {
    "id": 1,
    "code": "F01",
    "amount": 0.5,
    "parent": None,
    "state": "l'avoir",
    "note": "axb",
}
INVOICE_VIOLATION_CASES = [
    ({}, None),
    ({"id": 0}, "id:minimum"),
    ({"id": None}, "id:type"),
    ({"code": "F01\n"}, "code:pattern"),
    ({"amount": 0.0, "id": 0}, "amount:exclusiveMinimum"),
    ({"state": "Payée"}, "state:enum"),
    ({"note": "x"}, "note:minLength"),
    ({"note": "ab"}, "note:pattern"),
]


def reference_violations(text: str) -> set[tuple[str, str]]:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return {("$", "type")}
    required = {
        "timestamp",
        "event_type",
        "niveau",
        "client_id",
        "session_id",
        "user_agent",
    }
    violations = {(key, "required") for key in required - document.keys()}
    for key, value in document.items():
        if key in ("client_id", "produit_id"):
            is_integral = (
                type(value) is int or type(value) is float and value.is_integer()
            )
            rule = "type" if not is_integral else "minimum" if value < 1 else None
        elif key not in required | {"message"}:
            rule = "additionalProperties"
        elif not isinstance(value, str):
            rule = "type"
        elif key in ("event_type", "niveau"):
            rule = (
                None
                if value in (EVENT_TYPES if key == "event_type" else EVENT_LEVELS)
                else "enum"
            )
        else:
            rule = None if value or key == "timestamp" else "minLength"
        violations |= {(key, rule)} if rule else set()
    return violations


def test_fuzzed_document_violations_match_reference_validator(spark):
    rng = random.Random(7)
    seed_docs = [
        event(),
        event(produit_id=12, message='a "b"\\ é'),
        event(client_id=3.0).replace(": ", ":"),
    ]
    texts = set(seed_docs)
    while len(texts) < 4000:
        text = rng.choice(seed_docs)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            fragment = rng.choice(
                [*'"\\,:{}[] \n0.-eu', "", "", '"x":1,', "null", '"niveau": "info", ']
            )
            text = text[:pos] + fragment + text[pos + rng.choice([0, 0, 1, 2, 18]) :]
        texts.add(text)
    docs_df = spark.createDataFrame([(text,) for text in texts], "doc string")
    for text, violations in docs_df.select(
        "doc", documents.violations("doc", EVENTS.contract)
    ).collect():
        assert sorted(map(tuple, violations)) == sorted(
            reference_violations(text)
        ), text


def test_fast_path_accepts_valid_documents_in_any_key_order(spark):
    members = list(
        json.loads(event(produit_id=4, message="x" * 200_000 + '"\n' * 50_000)).items()
    )
    rows = [
        (json.dumps(dict(members[offset:] + members[:offset])),)
        for offset in range(len(members))
    ]
    docs_df = spark.createDataFrame(rows, "doc string")
    assert docs_df.filter(
        documents.plainly_valid("doc", EVENTS.contract)
    ).count() == len(rows)


def test_json_schema_validates_typed_rows_and_documents_consistently(spark):
    contract = Contract.from_json_schema(INVOICE_JSON_SCHEMA)
    rows = [
        (json.dumps(VALID_INVOICE | overrides), expected)
        for overrides, expected in INVOICE_VIOLATION_CASES
    ]
    docs_df = spark.createDataFrame(rows, "doc string, expected string")
    typed_df = docs_df.selectExpr(
        "*", f"inline(array(from_json(doc, '{contract.schema}')))"
    )
    result_df = typed_df.select(
        "expected",
        contract.reason(),
        documents.reason("doc", contract),
        contract.conforms(),
    )
    for expected, row_reason, document_reason, conforms in result_df.collect():
        assert (row_reason, document_reason, conforms) == (
            expected,
            expected,
            expected is None,
        )


@pytest.mark.parametrize(
    "changes",
    [
        {"oneOf": []},
        {"additionalProperties": True},
        {"properties": {"id": {"type": "integer", "maximum": 9}}},
        {"properties": {"id": {"type": "array"}}},
    ],
)
def test_rejects_unsupported_json_schema_features(changes):
    with pytest.raises(ValueError):
        Contract.from_json_schema(INVOICE_JSON_SCHEMA | changes)


def test_data_tests_count_injected_violations(spark):
    child_rows = [
        (1, "a", 1),
        (1, "z", 9),
        (1, "z", 9),
        (2, None, None),
        (2, "y", 1),
        (None, "a", 1),
        (None, "a", 1),
    ]
    tables = {
        "child": spark.createDataFrame(
            child_rows, "id int, kind string, parent_id int"
        ),
        "parent": spark.createDataFrame([(1,), (1,), (5,), (None,)], "id bigint"),
    }
    suite = [
        primary_key_tests("child", "id"),
        ColumnTests("child", "kind", accepted_values=("a", "b")),
        ColumnTests("child", "parent_id", unique=True, parent=("parent", "id")),
        ColumnTests("parent", "id", not_null=True),
    ]
    assert {tuple(row) for row in run_tests(tables, suite).collect()} == {
        ("child", "id", "not_null", 2, "fail"),
        ("child", "id", "unique", 2, "fail"),
        ("child", "kind", "accepted_values", 2, "fail"),
        ("child", "parent_id", "unique", 2, "fail"),
        ("child", "parent_id", "relationships", 2, "fail"),
        ("parent", "id", "not_null", 1, "fail"),
    }
