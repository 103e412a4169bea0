"""Find each name's best-scoring master name without a full cross join.

A score of 85 or more arises in only three cases (see ``name_score``), and each provides a
signature that can serve as an equi-join key:

* The names, or their reordered words, differ by a few characters. A missing character breaks two
  bigrams and an extra one breaks one, so the names share most of their bigrams.
* One name, or most of its words, is an approximate substring of the other. The containing name
  then has most of the contained name's trigrams.
* Names of dissimilar length share a word. All such pairs get the same score, so one representative
  master name per word and length is enough, however common the word is.

The first two use an overlap join on the signatures from ``name_traces``; only the joined pairs are scored.
The number of distinct bigrams is bounded, so the join buckets grow with the input. Large searches therefore
count shared bigrams in tiles (see ``name_tiles``), where a pair of names costs a few bits instead of a row.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators import name_traces
from closebook.operators.name_offers import (
    Scorer,
    format_matches,
    select_best_candidates,
    distinct_names,
    find_exact_matches,
    scored,
    find_shared_word_candidates,
)
from closebook.operators.name_score import SHARED_WORD_SCORE
from closebook.operators.name_tiles import find_best_pairs
from closebook.operators.overlap import BucketBalancingConfig, overlap_join
from closebook.operators.reshape import union_all
from closebook.operators.skew import repartition_if_small
from closebook.scratch import materialize, materialize_measured
from closebook.session import run_in_parallel

MATCH_THRESHOLD = 85
# Above this many name pairs, the built-in scorer uses the tiled search. The result is the same.
TILED_FROM_PAIRS = 5e7
# A large join may first run passes at these stricter thresholds, which are cheap and match most
# names. The passes continue while many names remain unmatched, or while the candidate fan-out
# per name is high, as it is within a large cluster of similar names.
STRICT_THRESHOLDS = (96, 92, 89)
LARGE_NAME_COUNT = 100_000
MANY_CANDIDATES_PER_NAME = 100
# A cluster with fewer pairs than this is cheaper to score than to detect.
SMALL_FAMILY_PAIRS = 1e7

_SAMPLE_NAMES_PER_SIDE = 3000
_NAME_BYTES_PER_TASK = 24 << 10


def best_matches(
    wanted: DataFrame,
    master: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    balancing: BucketBalancingConfig = BucketBalancingConfig(),
    scorer: Scorer | None = None,
) -> DataFrame:
    """Match the normalised names in ``wanted`` (name) to those in ``master`` (name, id).

    Returns one row (name, match, match_id, score) per distinct name whose best score is at least
    ``threshold``. A duplicated master name resolves to its largest id, and score ties go to the
    master name with the lowest minimum id. Null and empty names never match.

    The search is exact at every threshold; a higher one generates fewer candidate pairs. ``master``
    is read twice, so it should be materialized.

    A custom ``scorer`` replaces the built-in score, and the threshold applies to it. It receives every pair
    that the built-in score would accept on more than just a single shared word. Identical names score 100.
    """
    if not MATCH_THRESHOLD <= threshold <= 100:
        raise ValueError(
            f"The search is built for thresholds from {MATCH_THRESHOLD} to 100, got {threshold}"
        )
    names, unmatched_count, master_count = distinct_names(wanted, master)
    matches = [find_exact_matches(names)]
    search = partial(_search_by_overlap, balancing=balancing, scorer=scorer)
    if not unmatched_count * master_count:
        return matches[0]
    if unmatched_count * master_count > TILED_FROM_PAIRS and not scorer:
        return matches[0].union(
            _search_tiles(names, threshold, unmatched_count, master_count)
        )

    ngram_counts = name_traces.count_frequent_ngrams(master)
    # The count of the most frequent trigram is an upper bound on the size of any cluster of similar names.
    max_cluster_fraction = min(
        max(
            (count for ngram, count in ngram_counts.items() if len(ngram) == 3),
            default=0,
        )
        / master_count,
        1,
    )
    is_large_search = (
        unmatched_count > LARGE_NAME_COUNT
        or max_cluster_fraction**2 * unmatched_count * master_count > SMALL_FAMILY_PAIRS
    )
    strict_thresholds = [
        min_score
        for min_score in STRICT_THRESHOLDS
        if is_large_search and min_score > threshold
    ]
    tolerance_cols = {
        min_score: f"allowance_{index}"
        for index, min_score in enumerate([*strict_thresholds, threshold])
    }
    signatures = materialize(
        name_traces.build_signatures(
            repartition_if_small(names, _NAME_BYTES_PER_TASK), ngram_counts
        ).withColumns(
            {
                column: name_traces.mismatch_tolerance(min_score)
                for min_score, column in tolerance_cols.items()
            }
        )
    )
    for min_score in strict_thresholds:
        if unmatched_count <= LARGE_NAME_COUNT and not _has_high_candidate_fanout(
            _allowed(signatures, tolerance_cols[threshold]),
            unmatched_count,
            master_count,
        ):
            break
        matches.append(
            search(
                _allowed(signatures, tolerance_cols[min_score]),
                min_score,
                unmatched_count * master_count,
            )
        )
        unmatched, metrics = materialize_measured(
            signatures.filter("on_left").join(matches[-1], "name", "anti"),
            names="count_if(role = 'outer')",
        )
        signatures = signatures.filter("NOT on_left").unionByName(unmatched)
        unmatched_count = metrics["names"]
    return union_all(
        [
            *matches,
            search(
                _allowed(signatures, tolerance_cols[threshold]),
                threshold,
                unmatched_count * master_count,
            ),
        ]
    )


def _search_tiles(
    names: DataFrame, floor: float, unknown: int, known: int
) -> DataFrame:
    """Use the tiled search to find each unmatched name's best match scoring at least ``floor``."""
    shared_word_matches = materialize(
        select_best_candidates(find_shared_word_candidates(names, many=True), floor)
    )
    queries = names.filter("on_left").join(shared_word_matches, "name", "left")
    queries = queries.selectExpr("name", f"greatest(score, {floor}D) AS floor")
    candidates = scored(
        find_best_pairs(queries, names.filter("NOT on_left"), unknown, known)
    )
    return materialize(
        format_matches(
            select_best_candidates(candidates.unionByName(shared_word_matches), floor)
        )
    )


def _allowed(signatures: DataFrame, tolerance_col: str) -> DataFrame:
    return signatures.select("*", f"{tolerance_col}.*").filter("letters_allowed >= 0")


def _has_high_candidate_fanout(rows: DataFrame, unknown: int, known: int) -> bool:
    """Estimate whether the candidate count per name is high by sampling a few thousand names from each side."""
    left_fraction, right_fraction = (
        _SAMPLE_NAMES_PER_SIDE / max(count, _SAMPLE_NAMES_PER_SIDE)
        for count in (unknown, known)
    )
    sample = materialize(
        rows.sampleBy(
            F.expr("int(on_left)"), {1: left_fraction, 0: right_fraction}, seed=0
        )
    )
    return (
        overlap_join(sample, name_traces.bitmask_prefilter()).count()
        / (left_fraction * right_fraction)
        > MANY_CANDIDATES_PER_NAME * unknown
    )


def _search_by_overlap(
    rows: DataFrame,
    floor: float,
    pair_count: int,
    balancing: BucketBalancingConfig,
    scorer: Scorer | None,
) -> DataFrame:
    """Use an overlap join to find each unmatched name's best match scoring at least ``floor``."""
    pairs = overlap_join(
        rows,
        name_traces.bitmask_prefilter(),
        balancing if pair_count > balancing.from_pairs else None,
    )
    candidates = scored(pairs, scorer)
    if floor <= SHARED_WORD_SCORE and not scorer:
        candidates = candidates.unionByName(
            find_shared_word_candidates(rows.filter("role = 'outer'"))
        )
    return materialize(format_matches(select_best_candidates(candidates, floor)))
