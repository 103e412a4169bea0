"""Tests comparing fast-path JSON validation with the parser. Documents are synthetic, many deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from closebook.operators import documents
from closebook.operators.contracts import Contract, Field
from closebook.sources.flows import CUSTOMERS

EXPORTED_DOCUMENT = (
    '{"a": "é, {x}","_id": {"$oid": "0f"}, "n": -10.5, "t":true, "z": null, "e": {}}'
)


def test_is_json_object_matches_parser_on_fuzzed_input(spark):
    rng = random.Random(3)
    texts = [None, "", "{}", "[]", EXPORTED_DOCUMENT, EXPORTED_DOCUMENT * 2]
    for _ in range(4000):
        chars = list(EXPORTED_DOCUMENT)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ \t0-.e😀']
            )
        texts.append("".join(chars))
    docs_df = spark.createDataFrame(zip(texts), "doc string")
    assert not docs_df.filter(
        ~documents.is_json_object("doc").eqNullSafe(
            documents.members("doc").isNotNull()
        )
    ).collect()


def test_typical_exported_document_uses_fast_path(spark, monkeypatch):
    monkeypatch.setattr(documents, "members", lambda _: F.lit(None))
    assert (
        spark.createDataFrame([(EXPORTED_DOCUMENT,)], "doc string")
        .select(documents.is_json_object("doc"))
        .first()[0]
    )


def test_fast_path_validates_simple_patterns(spark):
    valid_customer = {
        "client_id": 1,
        "code": "CLI00001",
        "libelle": "Dorval",
        "segment": "PME",
        "siret": "1" * 14,
    }
    cases = [
        {},
        {"code": "CLI000012"},
        {"code": "xCLI00001"},
        {"siret": "1" * 14 + "\n"},
    ]
    docs_df = spark.createDataFrame(
        [(json.dumps(valid_customer | overrides),) for overrides in cases], "doc string"
    )
    result_df = docs_df.select(
        *(
            check("doc", CUSTOMERS.contract)
            for check in (documents.plainly_valid, documents.reason)
        )
    )
    assert result_df.collect() == [
        (True, None),
        *[(False, "code:pattern")] * 2,
        (False, "siret:pattern"),
    ]


def test_pattern_that_can_match_across_fields_falls_back_to_parser(spark):
    docs_df = spark.createDataFrame([('{"a": "x", "b": "y"}',)], "doc string")
    reason = documents.reason("doc", Contract(Field("a", pattern=".+")))
    assert docs_df.select(reason).first()[0] == "b:additionalProperties"
