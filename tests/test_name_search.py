"""Tests for name similarity scoring and candidate search, against brute force. All names are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.functions.subsequence import batch_ratio, batch_window_ratio
from closebook.operators import name_search, name_traces
from closebook.operators.name_forest import (
    LARGE_MASTER_THRESHOLD,
    LshForestConfig,
    generate_candidates,
    quick_matches,
)
from closebook.operators.name_offers import distinct_names
from closebook.operators.name_score import with_name_score
from closebook.operators.name_search import best_matches
from closebook.operators.overlap import BucketBalancingConfig, overlap_join
from closebook.plans.migration.matching import match_by_name_approx
from tests.support import brute_force
from tests.support.awkward import write_tables
from tests.support.datasets import assert_same_rows
from tests.support.names import (
    ALPHABETS,
    generate_company_names,
    perturb_name,
    generate_name,
    generate_near_threshold_names,
)

TEXT_STRATEGY = st.text("AB C", max_size=12) | st.text("ABCD", min_size=60, max_size=70)
EAGER_BALANCING = BucketBalancingConfig(from_pairs=0, pairs_per_row=2, tile_rows=15)


@pytest.fixture(scope="module")
def scored_pairs(spark):
    """Return perturbed name pairs with their scores, and their signatures in separate buckets for each pair."""
    rng, pairs = random.Random(17), []
    for pair_id in range(12_000):
        letters = rng.choice(ALPHABETS)
        name = " ".join(
            generate_name(rng, letters) for _ in range(9 if pair_id % 100 == 0 else 1)
        )
        a, b = rng.sample([name, perturb_name(rng, name, letters)], 2)
        pairs.append((a, b, round(brute_force.score(a, b), 6)))
    name_rows = [
        (pair_id, pair[side], side == 0)
        for pair_id, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    names_df = spark.createDataFrame(
        name_rows, "pair bigint, name string, on_left boolean"
    )
    signatures_df = name_traces.build_signatures(
        names_df, name_traces.count_frequent_ngrams(names_df)
    )
    return (
        pairs,
        signatures_df.withColumn("bucket", F.expr("3 * pair + bucket")).checkpoint(),
    )


def assert_search_is_exact(spark, queries, master, **options):
    matches_df = best_matches(
        spark.createDataFrame([(name,) for name in queries], "name string"),
        spark.createDataFrame(master, "id bigint, name string"),
        **options,
    )
    expected = brute_force.best_matches(queries, master)
    assert_same_rows(
        matches_df.drop("match"), [(name, *match) for name, match in expected.items()]
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), max_size=5))
def test_batch_ratios_match_reference_implementation(pairs):
    left, right = (
        pa.array([None, *(pair[side] for pair in pairs)], pa.string())
        for side in (0, 1)
    )
    assert all(
        brute_force.lcs_length(*pair) == brute_force.lcs_length_dp(*pair)
        for pair in pairs
    )
    assert batch_ratio(left, right).to_pylist() == [
        0,
        *(brute_force.ratio(*pair) for pair in pairs),
    ]
    assert batch_window_ratio(left[1:], right[1:]).to_pylist() == [
        brute_force.partial_ratio(*pair) for pair in pairs
    ]


def test_scores_match_reference_implementation(spark):
    rng = random.Random(3)
    names = [generate_name(rng, "ABCDEFG") for _ in range(1500)]
    pairs = [(name, perturb_name(rng, name, "ABCDEFG")) for name in names]
    pairs += [
        ("A", None),
        ("", ""),
        ("AB", "AB" + "C" * 14),
        ("AB", "AB" + "C" * 15),
        ("ABCD", "ABCDEF"),
    ]
    scored_df = with_name_score(
        spark.createDataFrame(pairs, "a string, b string"), "a", "b"
    )
    assert_same_rows(scored_df, [(*pair, brute_force.score(*pair)) for pair in pairs])


@pytest.mark.parametrize("letters", ALPHABETS)
def test_exact_search_matches_brute_force(spark, letters):
    queries, master = generate_near_threshold_names(letters, masters=80, wanted=600)
    assert_search_is_exact(
        spark, [*queries, "", None], [*master, (900, ""), (901, None)]
    )


@pytest.mark.parametrize("floor", [85, *name_search.STRICT_THRESHOLDS])
def test_every_pair_meeting_threshold_becomes_a_candidate(spark, scored_pairs, floor):
    pairs, signatures_df = scored_pairs
    df = signatures_df.withColumn(
        "allowed", name_traces.mismatch_tolerance(floor)
    ).select(*signatures_df.columns, "allowed.*")
    candidates_df = (
        overlap_join(df.filter("letters_allowed >= 0"), name_traces.bitmask_prefilter())
        .select("left_pair")
        .distinct()
    )
    candidate_ids = {pair_id for (pair_id,) in candidates_df.collect()}
    for pair_id, (a, b, score) in enumerate(pairs):
        shared_word_match = score == 85.5 and set(a.split()) & set(b.split())
        assert pair_id in candidate_ids or score < floor or shared_word_match, (
            a,
            b,
            score,
        )


def test_strict_passes_and_bucket_balancing_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(name_search, "SMALL_FAMILY_PAIRS", 0)
    monkeypatch.setattr(name_search, "MANY_CANDIDATES_PER_NAME", 0)
    queries, master = generate_near_threshold_names(
        "ABCDEFGHIJKL", masters=60, wanted=300
    )
    branch_names = [f"GROUPE ALPHA AGENCE {number}" for number in range(100, 400, 3)]
    master += [(1000 + index, name) for index, name in enumerate(branch_names[::2])]
    assert_search_is_exact(
        spark,
        queries + branch_names,
        master,
        balancing=BucketBalancingConfig(0, pairs_per_row=4, tile_rows=30),
    )


def test_ties_are_broken_by_oldest_name_then_newest_customer(spark):
    master = [
        (5, "ATELIERS ZINTRAC DE VOLUBRINE"),
        (3, "ATELIERS QUORVANE DE PLIMOUX"),
        (9, "ATELIERS QUORVANE DE PLIMOUX"),
    ]
    matches_df = best_matches(
        spark.createDataFrame([("ATELIERS KWY",)], "name string"),
        spark.createDataFrame(master, "id bigint, name string"),
    )
    assert [(row.match_id, row.score) for row in matches_df.collect()] == [(9, 85.5)]


@pytest.mark.parametrize("balancing", [None, EAGER_BALANCING])
def test_overlap_join_returns_each_qualifying_pair_once(spark, balancing):
    rng = random.Random(11)
    rows = [
        (
            key,
            key % 2 == 0,
            sorted(rng.sample(range(14), rng.randint(0, 7))),
            rng.randint(0, 2),
        )
        for key in range(500)
    ]
    df = spark.createDataFrame(
        rows, "id bigint, on_left boolean, tokens array<int>, slack int"
    ).checkpoint()
    pairs_df = overlap_join(df.selectExpr("*", "0L AS bucket"), F.lit(True), balancing)
    expected = [
        (left_id, right_id)
        for (left_id, _, a, left_slack), (right_id, _, b, right_slack) in product(
            rows[::2], rows[1::2]
        )
        if len(set(a) - set(b)) <= left_slack and len(set(b) - set(a)) <= right_slack
    ]
    assert_same_rows(pairs_df.select("left_id", "right_id"), expected)


def test_approx_search_misses_few_strong_matches(spark, dataset):
    best_scores = {
        code: score for code, _, score in dataset.expected("match_by_name")[1]
    }
    names = {
        (source, key): name
        for source, key, name in dataset.expected("normalize_names")[1]
    }
    matches = {
        row.cdcli: row for row in match_by_name_approx(spark, dataset.folder).collect()
    }
    for code, row in matches.items():
        assert row.score >= 85
        assert row.score == pytest.approx(
            brute_force.score(names["ERP", code], names["CRM", str(row.client_id)])
        )
    strong_matches = [code for code, score in best_scores.items() if score > 86]
    missed = [
        code
        for code in strong_matches
        if code not in matches or matches[code].score < best_scores[code] - 1e-6
    ]
    assert len(missed) <= 0.03 * len(strong_matches)


def test_approx_search_matches_long_names_with_several_typos(spark, tmp_path):
    rng = random.Random(23)
    words = [
        "".join(rng.choices("AEIOULMNRT", k=rng.randint(4, 9))) for _ in range(200)
    ]
    lengths = [*range(20, 60, 2), *range(60, 201, 20)]
    master_names = [
        " ".join(rng.choices(words, k=40))[:length].strip() for length in lengths
    ]

    def add_typos(name: str, num_typos: int) -> str:
        positions = rng.sample(
            [i for i, letter in enumerate(name) if letter != " "], num_typos
        )
        return "".join(
            rng.choice("QWXZKJ") if i in positions else letter
            for i, letter in enumerate(name)
        )

    queries = [
        add_typos(name, num_typos)
        for name in master_names
        for num_typos in (1, 2, 3, 4)
    ]
    tables = {
        "crm_client": [
            (key, None, name, None, None) for key, name in enumerate(master_names)
        ],
        "erp_client": [(name, name, None, False, None) for name in queries],
    }
    expected = brute_force.best_matches(queries, enumerate(master_names))
    strong_matches = [
        (name, key, score)
        for name, (key, score) in expected.items()
        if round(score, 6) >= 86
    ]
    assert len(strong_matches) > 100
    assert_same_rows(
        match_by_name_approx(spark, str(write_tables(tmp_path, tables))), strong_matches
    )


def compute_miss_rate(matches_df, best_scores: dict[str, float]) -> float:
    scores = {row.name: row.score for row in matches_df.collect()}
    strong_matches = [
        name for name, score in best_scores.items() if round(score, 6) > 86
    ]
    return sum(
        scores.get(name, 0) < best_scores[name] - 1e-6 for name in strong_matches
    ) / len(strong_matches)


def test_approx_search_miss_rate_is_at_most_3_percent_with_up_to_four_typos(spark):
    queries, master_names, *dfs = generate_company_names(spark, 400, 200)
    best_scores = {
        name: score
        for name, (_, score) in brute_force.best_matches(
            queries, enumerate(master_names)
        ).items()
    }
    matches_df = quick_matches(*dfs)
    assert len(best_scores) > 120 and compute_miss_rate(matches_df, best_scores) <= 0.03
    assert_same_rows(
        quick_matches(*(df.repartition(5) for df in dfs)), matches_df.collect()
    )


def test_approx_search_miss_rate_is_at_most_3_percent_on_large_input(spark):
    _, _, *dfs = generate_company_names(spark, 30_000, 600)
    best_scores = {
        row.name: row.score for row in best_matches(*dfs, threshold=86).collect()
    }
    assert compute_miss_rate(quick_matches(*dfs), best_scores) <= 0.03


@pytest.mark.parametrize("letters", ALPHABETS)
def test_approx_search_finds_reordered_truncated_and_extended_names(spark, letters):
    queries, master = generate_near_threshold_names(letters, masters=80, wanted=300)
    best_scores = {
        name: score
        for name, (_, score) in brute_force.best_matches(queries, master).items()
    }
    dfs = spark.createDataFrame(zip(queries), "name string"), spark.createDataFrame(
        master, "id bigint, name string"
    )
    assert compute_miss_rate(quick_matches(*dfs), best_scores) <= 0.03


def test_approx_search_candidate_count_scales_near_linearly(spark):
    pairs_per_query = []
    for count in (2000, 6000, 18_000):
        names_df, query_count, _ = distinct_names(
            *generate_company_names(spark, count, count // 4)[2:]
        )
        pairs_per_query.append(generate_candidates(names_df).count() / query_count)
    assert (
        pairs_per_query[2] < 1.25 * pairs_per_query[1] < 1.7 * pairs_per_query[0]
    ), pairs_per_query
    assert [
        LshForestConfig().bands_for(scale * LARGE_MASTER_THRESHOLD)
        for scale in (0, 1, 2, 1024)
    ] == [32, 32, 46, 172]


@pytest.mark.parametrize("search", [best_matches, quick_matches])
def test_custom_scorer_ranks_candidates(spark, search):
    queries = spark.createDataFrame(
        [("VOLUBRINE ZINTRAC",), ("PLIMOUX QUORVANE",)], "name string"
    )
    master = [
        (1, "ZINTRAC VOLUBRINE"),
        (2, "VOLUBRINE ZINTRUK"),
        (3, "QUORVANE PLIMOUX"),
    ]
    master = spark.createDataFrame(master, "id bigint, name string")
    matches_df = search(
        queries,
        master,
        scorer=lambda name, candidate: 100 - 5 * F.levenshtein(name, candidate),
    )
    assert_same_rows(matches_df, [("VOLUBRINE ZINTRAC", "VOLUBRINE ZINTRUK", 2, 90.0)])
