"""Prepare training tokens from raw documents: language ID, exact and near deduplication, decontamination, BPE.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage processes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor recomputes at most one stage. The CLI writes stage results to the
output directory instead, and resumes after the last completed stage when rerun with the same directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.bpe import encode_texts
from closebook.llm.columns import unique_column_name
from closebook.llm.decontamination import Benchmark, remove_contamination
from closebook.llm.exact_dedup import drop_copies
from closebook.llm.language_id import drop_unidentified
from closebook.llm.queries import (
    train_corpus_language_model,
    load_tokenizer,
    read_documents,
    read_table,
)
from closebook.llm.simhash import drop_near_copies
from closebook.llm.stage_runs import run_stages
from closebook.scratch import materialize
from closebook.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on the labelled documents.

    Texts that are null, empty or have no letters are dropped; others are classified on their full text.
    Duplicate rows get the same result. Rows with a null ID or language are classified but excluded from
    training. Without training data, all texts containing a letter are kept. Empty input produces empty
    output, and all columns are unchanged.
    """
    return drop_unidentified(docs, train_corpus_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace.

    Keeps the longest document, breaking ties by smallest ID (nulls last). Duplicate rows are reduced to one.
    Full texts are compared, and null and blank texts form one group. Empty input produces empty output,
    and all columns are unchanged.
    """
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash near-duplicates.

    Keeps the smallest ID (nulls last). Duplicate rows are reduced to one. Fingerprints cover the full text,
    and null and blank texts share a fingerprint. Empty input produces empty output, and all columns are unchanged.
    """
    return drop_near_copies(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from texts and drop documents that consist mostly of such passages.

    Full texts are searched, and ``n_chars`` is recomputed for modified texts. Uncontaminated, null and empty texts
    and all other columns are unchanged. Duplicate rows get the same result, and empty input produces empty output.
    """
    return remove_contamination(
        docs,
        Benchmark.from_table(read_table(spark, sf_dir, "benchmark")),
        length_col="n_chars",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null and empty texts have no tokens. Duplicate rows are each encoded, and empty input produces empty output.
    Existing columns with those three names are overwritten; all others are unchanged.
    """
    decoded_col = unique_column_name()
    encoded_df = encode_texts(docs, load_tokenizer(), decoded_col=decoded_col)
    return encoded_df.withColumn(
        "round_trip", F.col(decoded_col) == F.coalesce("text", F.lit(""))
    ).drop(decoded_col)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line, and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of every stage; that of a stopped run resumes it",
    )
    args = parser.parse_args()
    docs = read_documents(build_session("closebook-corpus"), args.corpus)
    for result in run_stages(docs, STAGES, args.corpus, args.output):
        print(
            f"{result.name}: {result.documents:,} documents in {args.output}/{result.subfolder}"
        )


if __name__ == "__main__":
    main()
