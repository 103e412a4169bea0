"""Reports that apply each text operator to the tables in a corpus directory, with one row per document or page."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.batches import over_rows, map_arrow_values
from closebook.llm.bpe import encode_texts
from closebook.llm.chat import (
    format_conversations,
    parse_tagged_turns,
    build_tagged_template,
)
from closebook.llm.columns import constant
from closebook.llm.decontamination import Benchmark, find_contamination
from closebook.llm.exact_dedup import find_exact_duplicates, without_white_space
from closebook.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from closebook.llm.license_templates import BASE_PHRASES, NOTICES
from closebook.llm.licenses import scan_licenses
from closebook.llm.neighbours import NeighbourIndex
from closebook.llm.periodic_runs import find_runs
from closebook.llm.prefix_trie import build_trie
from closebook.llm.simhash import find_near_duplicates
from closebook.llm.template_compiler import unescape
from closebook.llm.tokenizer import ByteBpe
from closebook.llm.toxicity import score_toxicity, train_toxicity_model
from closebook.llm.url_filter import classify_urls
from closebook.llm.warc import read_records, write_archives
from closebook.operators.skew import salted_join, repartition_if_few_row_groups
from closebook.scratch import materialize, scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Test folds as (remainder, modulus) of the document id hash. Matching documents are excluded from training.
LANGUAGE_TEST_FOLD = (2, 4)
TOXICITY_TEST_FOLD = (0, 5)
# Vectors whose id is a multiple of this interval are used as nearest-neighbour queries.
QUERY_SAMPLE_INTERVAL = 20
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)

_CONVERSATION_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it to use all cores if it has too few row groups."""
    return repartition_if_few_row_groups(read_table(spark, data_dir, "documents"))


def held_out(remainder: int, modulus: int) -> Column:
    """Return a predicate that is true for documents in the held-out test fold."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents outside the test fold."""
    return train_language_model(docs.filter(~held_out(*LANGUAGE_TEST_FOLD)))


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and read every record back."""
    warc_dir = scratch_path(spark, "warc")
    records = read_records(
        write_archives(read_table(spark, data_dir, "pages"), warc_dir), warc_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_white_space(F.col("text")).cast("binary"), 256)
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), text_sha256=digest
    ).withColumnRenamed("id", "doc_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of phrases that explicitly name one."""
    scanned = scan_licenses(read_documents(spark, data_dir), BASE_PHRASES + NOTICES)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, matched items and decontaminated length.

    An item with a null id counts towards ``n_items`` but is excluded from the digest of the ids.
    """
    benchmark = Benchmark.from_table(read_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_documents(spark, data_dir).select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.char_length("clean_text"), F.lit(0))
        .cast("long")
        .alias("clean_chars"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_corpus_language_model(docs)
    )
    is_held_out = held_out(*LANGUAGE_TEST_FOLD)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "id AS doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES`` and report the matching rule."""
    rules = constant(
        URL_RULES, "array<struct<host: string, path: string, verdict: string>>"
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), spark.tvf.inline(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = held_out(*TOXICITY_TEST_FOLD)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash its turns and loss-span text as parsed from the formatted output."""
    formatted = format_conversations(
        turns.withColumn("conv_id", F.col("conv_id").cast("long")),
        build_tagged_template(),
    )
    segment = F.struct("text", "loss_spans")
    digests = map_arrow_values(
        lambda value: _digest_segments([value]), segment, _CONVERSATION_DIGEST_SCHEMA
    )
    with_digests = formatted.withColumns(
        {"digests": digests, "segment": F.when(~F.col("is_whole"), segment)}
    )
    materialized = materialize(with_digests.drop("text", "loss_spans"))

    # Partial SHA-256 digests can't be merged, so a split conversation's segments stream through one task in order.
    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, *_digest_segments(row[1] for row in group))
            for key, group in groupby(rows, lambda row: row[0])
        )

    sorted_segments = (
        materialized.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    split_digests = over_rows(
        digest_partition,
        sorted_segments.select("conv_id", "segment"),
        f"conv_id long, {_CONVERSATION_DIGEST_SCHEMA}",
    )
    return (
        materialized.filter("is_whole")
        .select("conv_id", "digests.*")
        .union(split_digests)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        docs, load_tokenizer(tokenizer_dir), packed=True, decoded_col="decoded"
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Report each document's periodic runs, the run with the highest exponent, and a digest of the collapsed text."""

    def has_higher_exponent(run: Column, best: Column) -> Column:
        return run["length"] * best["period"] > best["length"] * run["period"]

    max_exponent_run = F.aggregate(
        "runs",
        F.get("runs", 0),
        lambda best, run: F.when(has_higher_exponent(run, best), run).otherwise(best),
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_runs(docs.select("doc_id", "text").fillna({"text": ""}))
        .withColumn("steepest", max_exponent_run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "steepest.*",
            F.expr("1000 * steepest.length DIV steepest.period").alias(
                "exponent_milli"
            ),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2(
                F.trim(F.regexp_replace("collapsed_text", r"\s{2,}|[\t-\r]", " ")), 256
            ).alias("collapsed_sha256"),
        )
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per node of the conversation prefix trie, keyed by its smallest conversation id and depth."""
    trie = build_trie(turns, conversations)
    parents = trie.nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    return (
        salted_join(trie.nodes, parents, ["parent"], "left")
        .join(trie.end_digests(), "node", "left")
        .select(
            *"conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split(),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def _digest_segments(segments: Iterable[dict]) -> tuple[int, str, int, str, int]:
    n_turns = 0
    turns_digest = hashlib.sha256()
    loss_chars = 0
    loss_digest = hashlib.sha256()
    formatted_chars = 0
    for segment in segments:
        text = segment["text"]
        turns = parse_tagged_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
