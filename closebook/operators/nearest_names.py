"""Find each name's best-scoring master name, with no minimum score, using best-first search on upper bounds.

The overlap between two names gives an upper bound on their score, and a pair is scored only if it could still be the
best match. The higher a name's current best score, the more pairs are pruned. The first pass therefore uses a high
threshold, which resolves close matches and gives the remaining names a good starting score for the next pass.

Lower thresholds need more blocking keys per name, and the last pass counts shared bigrams against all master names
(see ``name_tiles``). Use this search only for the names that ``best_matches`` leaves unmatched.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.name_offers import (
    format_matches,
    select_best_candidates,
    distinct_names,
    find_exact_matches,
    scored,
    find_shared_word_candidates,
)
from closebook.operators.name_tiles import find_best_pairs, score_upper_bounds
from closebook.scratch import materialize, materialize_measured

# Each pass finds every best match that scores at or above its threshold.
SEARCH_PASS_THRESHOLDS = (80, 76, 72, 0)


def nearest_names(wanted: DataFrame, master: DataFrame) -> DataFrame:
    """Match like ``best_matches`` but without a threshold, omitting only names whose best score is 0."""
    names_df, unmatched_count, master_count = distinct_names(wanted, master)
    if not unmatched_count * master_count:
        return find_exact_matches(names_df)
    best_df = materialize(
        select_best_candidates(find_shared_word_candidates(names_df), 0)
    )
    is_unresolved = "true"
    for threshold in SEARCH_PASS_THRESHOLDS:
        unresolved_df = (
            names_df.filter("on_left")
            .join(best_df, "name", "left")
            .filter(is_unresolved)
        )
        queries_df, metrics = materialize_measured(
            unresolved_df.selectExpr("name", f"greatest(score, {threshold}D) AS floor"),
            names="count(*)",
        )
        if not metrics["names"]:
            break
        pairs_df = find_best_pairs(
            queries_df, names_df.filter("NOT on_left"), metrics["names"], master_count
        )
        best_df = materialize(
            select_best_candidates(scored(pairs_df).unionByName(best_df), 0)
        )
        is_unresolved = f"coalesce(score, 0) < {threshold}"
    return find_exact_matches(names_df).union(format_matches(best_df))


def ceiling(pairs: str, letters: str) -> Column:
    """Return the search's score upper bound as a column, for rows with each side's ``length`` and ``span``.

    ``pairs`` and ``letters`` are SQL expressions for the numbers of shared bigrams and letters.
    See ``name_tiles.score_upper_bounds``.
    """

    def compute_bounds(batch: pa.Array) -> pa.Array:
        columns = batch.flatten().to_numpy().astype(np.int64).reshape(-1, 6).T
        return pa.array(score_upper_bounds(*columns[:2], columns[2:4], columns[4:]))

    features = F.expr(
        f"array({pairs}, {letters}, left_length, left_span, right_length, right_span)"
    )
    return F.arrow_udf(compute_bounds, "double")(features)
