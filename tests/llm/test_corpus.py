"""Tests for the reports and pipeline on the sample corpus, and for the pipeline on synthetic edge cases."""

import base64
import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from closebook.llm import queries
from closebook.scratch import materialize
from closebook.statements import SqlStatements
from tests.llm.support import (
    to_multiset,
    collect_sorted_by_id,
    fingerprint,
    generate_text,
    expected_run_report,
    sha256,
    brute_force_component_ids,
    table,
    expected_trie_report,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES_WITH_REFERENCE_SQL = {
    "archived_record_types": queries.archived_pages,
    "exact_copies": queries.exact_copies,
    "license_phrases": queries.license_findings,
    "benchmark_leaks": queries.benchmark_leaks,
    "url_verdicts": queries.url_verdicts,
}


@pytest.fixture(scope="module")
def duck(sample):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample.folder}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(duck):
    return [
        text
        for (text,) in duck.execute(
            "SELECT text FROM documents ORDER BY doc_id"
        ).fetchall()
    ]


@pytest.fixture(scope="module")
def conversations(duck):
    turns_by_conv_id = defaultdict(list)
    for conv_id, role, text in duck.execute(
        "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    ).fetchall():
        turns_by_conv_id[conv_id].append((role, text or ""))
    return turns_by_conv_id


@pytest.mark.parametrize("statement", QUERIES_WITH_REFERENCE_SQL)
def test_report_matches_reference_sql(spark, sample, duck, statement):
    expected = duck.execute(SqlStatements().text(statement))
    columns = [column[0] for column in expected.description]
    assert to_multiset(
        QUERIES_WITH_REFERENCE_SQL[statement](spark, sample.folder).select(columns)
    ) == to_multiset(expected.fetchall())


def test_archived_pages_match_reference_payload_deduplication(spark, duck, tmp_path):
    pages = duck.execute("SELECT page_id, url, html FROM pages").fetchall()
    pages += [
        (-1 - page_id, url, html if page_id % 2 else None)
        for page_id, url, html in pages[::3]
    ]
    table(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, url, html in sorted(pages):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), digest.decode(), *type_and_reference, url)
        )
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_formatted_conversations_round_trip(spark, sample, conversations):
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    report_df = queries.conversation_digests(
        queries.read_table(spark, sample.folder, "conversations")
    )
    assert to_multiset(report_df.drop("formatted_chars")) == to_multiset(expected)


def test_trie_report_matches_prefix_enumeration(spark, sample, conversations):
    report_df = queries.trie_digests(
        queries.read_table(spark, sample.folder, "conversations")
    )
    assert to_multiset(report_df) == to_multiset(expected_trie_report(conversations))


def test_periodic_runs_match_brute_force(spark, sample, texts):
    rows = collect_sorted_by_id(
        queries.periodic_run_digests(queries.read_documents(spark, sample.folder))
    )
    assert [row[1:] for row in rows] == [
        expected_run_report(text.encode().split()) for text in texts
    ]


def test_near_duplicates_match_brute_force(spark, sample, texts):
    rows = collect_sorted_by_id(queries.near_duplicates(spark, sample.folder))
    expected = [fingerprint(text) for text in texts]
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [row.component_id for row in rows] == [
        rows[i].doc_id for i in brute_force_component_ids(expected, 4)
    ]


def test_token_digests_match_library_tokenizer(spark, sample, texts, library_tokenizer):
    rows = collect_sorted_by_id(queries.token_digests(spark, sample.folder))
    for row, encoding in zip(rows, library_tokenizer.encode_batch(texts), strict=True):
        decoded = library_tokenizer.decode(encoding.ids, skip_special_tokens=False)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (np.array(encoding.ids, "<u4"), decoded.encode())
        )
        assert row[1:] == (len(encoding), *digests)


def test_identifies_language_of_held_out_documents(spark, sample, duck):
    labels = dict(duck.execute("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.document_languages(spark, sample.folder).collect()
    assert len(rows) == len(labels) and np.mean([row.rejected for row in rows]) < 0.01
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_toxic_held_out_documents_rank_above_clean_documents(spark, sample, duck):
    labels = dict(duck.execute("SELECT doc_id, toxic FROM labels").fetchall())
    rows = [
        row
        for row in queries.toxicity_scores(spark, sample.folder).collect()
        if row.held_out
    ]
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if labels.get(row.doc_id) == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9 and (
        clean_scores >= 0.5
    ).mean() < 0.05


def test_chained_stages_filter_and_transform_edge_case_rows(spark, tmp_path):
    item = generate_text(15, 500)
    body = generate_text(3000, 501)
    rows = [
        (seed, generate_text(80, seed, lang), lang, "web", 1)
        for seed, lang in enumerate(["en", "de", "fr"] * 8)
    ]
    rows += [
        rows[0],
        (None, generate_text(80, 502), None, None, None),
        (30, None, "en", "web", 0),
        (31, "", "en", "web", 0),
    ]
    rows += [
        (32, rows[1][1].replace(" ", "\n"), "de", "web", 1),
        (33, body, "en", "web", 1),
    ]
    rows += [
        (34, f"{body} and", "en", "web", 1),
        (35, f"{generate_text(100_000, 503)} {item}", "en", "web", 1),
    ]
    table(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = with_colliding_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in (
                    to_multiset(input_df.select("doc_id"))
                    - to_multiset(docs_df.select("doc_id"))
                ).elements()
            )
        )
    assert dropped_ids == [[30, 31], [0, 32], [34], []]
    tokenized = {
        row.doc_id: row
        for row in corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).collect()
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in tokenized.values()
    )
    assert item not in tokenized[35].text and tokenized[35].n_chars == len(
        tokenized[35].text
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [0, 0, 1, 2, 3]),
        ("exact_dedup", [0, 2, 3, 7]),
        ("simhash_near_dedup", [0, 2, 3, 5]),
        ("benchmark_decontamination", [0, *range(8)]),
        ("bpe_encoding", [0, *range(8)]),
    ],
)
def test_stage_handles_edge_case_rows_without_upstream_filtering(
    spark, tmp_path, name, kept
):
    rows = [
        (1, generate_text(80), "en", "web", 1),
        (None, generate_text(80), "en", "web", 1),
        (1, generate_text(80, 1), "en", None, None),
    ]
    rows += [(2, generate_text(40_000, 2), None, "web", 1), (None,) * 5]
    rows += [
        (3, None, "en", "web", 0),
        (4, "", "en", "web", 0),
        (5, " \n", "en", "web", 2),
    ]
    items = [(1, generate_text(15, 500)), (None, None), (2, "")]
    table(spark, items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = with_colliding_columns(table(spark, [rows[0], *rows], DOCUMENTS_SCHEMA))
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    num_columns = len(docs_df.columns)
    assert result_df.columns[:num_columns] == docs_df.columns
    assert to_multiset(row[:5] for row in result_df.collect()) == to_multiset(
        rows[i] for i in kept
    )
    assert {
        value
        for row in result_df.drop("ids").collect()
        for value in row[5 : num_columns - 1]
    } == {"mine"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
