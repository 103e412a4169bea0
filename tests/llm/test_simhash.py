"""Tests for SimHash fingerprints and Hamming ball hashing against all-pairs comparison, using synthetic texts."""

import random

import pytest

from closebook.llm.hamming import find_hamming_edges
from closebook.llm.simhash import drop_near_copies, find_near_duplicates, simhash
from tests.llm.support import (
    to_multiset,
    collect_sorted_by_id,
    documents,
    fingerprint,
    generate_text,
    brute_force_component_ids,
    table,
    with_colliding_columns,
)


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def generate_fingerprints():
    """Generate chains with Hamming steps of 1-7, pairs differing only in low or high bits, and one dense cluster."""
    rng, values = random.Random(1), {0, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for bits in (range(64), range(8), range(56, 64), range(4, 12), range(64)):
            values.add(value := flip_bits(value, rng.sample(bits, rng.randint(1, 7))))
    return sorted(
        values | {flip_bits(12345, rng.sample(range(0, 64, 5), 3)) for _ in range(200)}
    )


@pytest.mark.parametrize(
    "max_distance, held_variants",
    [(4, 2**21), (4, 2000), (3, 2**21), (5, 2**22), (0, 9)],
)
def test_connected_components_match_brute_force(spark, max_distance, held_variants):
    values = generate_fingerprints()
    signed_df = table(
        spark,
        [(value - (value >> 63 << 64),) for value in values * 2],
        "fingerprint long",
    )
    components = {value: {value} for value in values}
    for a, b in find_hamming_edges(signed_df, max_distance, held_variants).collect():
        merged = components[a % 2**64] | components[b % 2**64]
        components |= dict.fromkeys(merged, merged)
    assert [min(components[value]) for value in values] == [
        values[i] for i in brute_force_component_ids(values, max_distance)
    ]


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster = [(1 << low | 1 << high,) for high in range(63) for low in range(high)]
    assert find_hamming_edges(
        table(spark, cluster, "fingerprint long"), 4
    ).count() < 12 * len(cluster)


def test_fingerprints_and_duplicate_groups_match_brute_force(spark):
    near_duplicates = [
        f"{generate_text(400, seed % 5)} {generate_text(seed % 9, seed)}"
        for seed in range(60)
    ]
    texts = [
        None,
        "",
        " \n",
        "one",
        "One  TWO\x0bthree",
        "É é a\u00a0b c d",
        "a b c d e",
        generate_text(150_000),
        *near_duplicates,
    ]
    results = collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts)).select(
            "id", "fingerprint", "keep_id", "kept"
        )
    )
    expected = [fingerprint(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in results] == expected
    assert [row.keep_id for row in results] == brute_force_component_ids(expected, 4)
    assert all(row.kept == (row.id == row.keep_id) for row in results)
    assert sum(row.kept for row in results) < 25


def test_unigram_shingles_cover_text_longer_than_one_block(spark):
    text = generate_text(120_000)
    assert documents(spark, [text]).select(simhash("text", 1)).first()[
        0
    ] % 2**64 == fingerprint(text, 1)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(300)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, text.upper()),
        (None, generate_text(300, 1)),
    ]
    docs = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text", "kept")) == to_multiset(
        [(7, text, "mine"), (None, generate_text(300, 1), "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(documents(spark, [])).collect() == []


def test_rejects_max_distance_too_large_to_enumerate(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_edges(table(spark, [], "fingerprint long"), 7)
