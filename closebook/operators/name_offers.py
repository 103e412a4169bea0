"""Steps shared by all name searches: deduplicate names, score candidates and select each name's best match.

A candidate is (name, match, first_id, match_id, score). A duplicated master name resolves to its largest id,
and score ties go to the master name with the lowest minimum id.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.name_score import (
    LONG_PARTIAL_LENGTH_RATIO,
    SHARED_WORD_SCORE,
    PARTIAL_LENGTH_RATIO,
    round_score,
    with_name_score,
)
from closebook.operators.reshape import union_all
from closebook.operators.skew import prefilter, salted_join
from closebook.scratch import materialize_measured

# A custom function that scores a query name against a master name, from 0 to 100.
Scorer = Callable[[Column, Column], Column]


def distinct_names(wanted: DataFrame, master: DataFrame) -> tuple[DataFrame, int, int]:
    """Return (deduplicated names, unmatched count, master count). ``on_left`` flags names absent from ``master``."""
    all_names = union_all(
        [wanted.selectExpr("name", "true AS wanted"), master.select("name", "id")]
    )
    deduplicated = all_names.groupBy("name").agg(
        F.expr("count(wanted) > 0 AS wanted"),
        F.expr("count(id) = 0 AS on_left"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
    )
    names, metrics = materialize_measured(
        deduplicated,
        unknown="count_if(on_left AND name != '')",
        known="count(first_id)",
    )
    return names.filter("name != ''"), metrics["unknown"], metrics["known"]


def find_exact_matches(names: DataFrame) -> DataFrame:
    """Return matches for the query names that are identical to a master name."""
    exact_matches = names.filter("wanted AND NOT on_left")
    return exact_matches.selectExpr(
        "name", "name AS match", "last_id AS match_id", "100D AS score"
    )


def scored(pairs: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Return a scored candidate for each pair of ``distinct_names`` rows, prefixed ``left_`` and ``right_``."""
    candidates = pairs.selectExpr(
        "left_name AS name",
        "right_name AS match",
        "right_first_id AS first_id",
        "right_last_id AS match_id",
    )
    if scorer:
        return candidates.withColumn(
            "score", scorer(F.col("name"), F.col("match")).cast("double")
        ).dropna()
    return with_name_score(candidates, "name", "match")


def find_shared_word_candidates(names: DataFrame, many: bool = False) -> DataFrame:
    """Pair each unmatched name with the lowest-id master name per shared word and length in the partial match range.

    Set ``many`` for large inputs: an extra job lists the query words, so no other words are sorted and shuffled.
    """
    words = names.selectExpr("*", "explode(array_distinct(split(name, ' '))) AS word")
    master_words = words.filter("NOT on_left")
    if many:
        query_words, metrics = materialize_measured(
            words.filter("on_left").select("word").distinct(), words="count(*)"
        )
        master_words = prefilter(master_words, query_words, metrics["words"])
    representatives = master_words.groupBy(
        "word", F.expr("length(name) AS match_length")
    ).agg(F.expr("min(struct(first_id, last_id AS match_id, name AS match)) AS first"))
    length_ratio_expr = (
        "greatest(length(name), match_length) / least(length(name), match_length)"
    )
    candidates = salted_join(
        words.filter("on_left").select("name", "word"), representatives, ["word"]
    )
    candidates = candidates.filter(
        f"{length_ratio_expr} BETWEEN {PARTIAL_LENGTH_RATIO} AND {LONG_PARTIAL_LENGTH_RATIO}"
    )
    return candidates.selectExpr("name", "first.*", f"{SHARED_WORD_SCORE}D AS score")


def select_best_candidates(candidates: DataFrame, floor: float) -> DataFrame:
    """Return each name's highest-scoring candidate, provided it scores at least ``floor``."""
    with_sort_key = candidates.withColumn("behind", -round_score())
    best = with_sort_key.groupBy("name").agg(
        F.expr("min(struct(behind, first_id, match, match_id, score)) AS best")
    )
    return (
        best.filter(f"-best.behind >= {floor}").select("name", "best.*").drop("behind")
    )


def format_matches(candidates: DataFrame) -> DataFrame:
    """Project candidates to the output schema of the name searches."""
    return candidates.select("name", "match", "match_id", "score")
