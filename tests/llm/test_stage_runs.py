"""Tests for resuming an interrupted pipeline run, using stub stages and a simulated failure."""

import pytest
from pyspark.sql import functions as F

from closebook.llm.stage_runs import read_stage, run_stages
from tests.llm.support import to_multiset


def even(spark, docs, corpus):
    return docs.filter("id % 2 = 0")


def small(spark, docs, corpus):
    return docs.filter("id < 5")


def failing(spark, docs, corpus):
    return docs.filter(F.isnull(F.assert_true(F.col("id") < 8, "stopped part-way")))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = spark.range(10)
    corpus_dir = f"{tmp_path}/corpus"
    run_dir = f"{tmp_path}/run"
    with pytest.raises(Exception, match="stopped part-way"):
        run_stages(docs, [("even", even), ("small", failing)], corpus_dir, run_dir)
    assert read_stage(spark, run_dir, "even").count() == 5
    with pytest.raises(FileNotFoundError):
        read_stage(spark, run_dir, "small")

    results = run_stages(
        docs, [("even", failing), ("small", small)], corpus_dir, run_dir
    )
    assert [(result.name, result.documents) for result in results] == [
        ("even", 5),
        ("small", 3),
    ]
    assert to_multiset(read_stage(spark, run_dir, "small")) == to_multiset(
        [(0,), (2,), (4,)]
    )
    assert (
        run_stages(docs, [("even", failing), ("small", failing)], corpus_dir, run_dir)
        == results
    )


def test_rejects_run_directory_with_different_corpus_or_stages(spark, tmp_path):
    docs = spark.range(0)
    corpus_dir = f"{tmp_path}/corpus"
    run_dir = f"{tmp_path}/run"
    assert run_stages(docs, [("even", even)], corpus_dir, run_dir)[0].documents == 0
    for stages, source_dir in [
        ([("even", even)], f"{tmp_path}/other"),
        ([("small", small)], corpus_dir),
        ([], corpus_dir),
    ]:
        with pytest.raises(ValueError, match="another corpus or of other stages"):
            run_stages(docs, stages, source_dir, run_dir)
