"""Tests for URL filtering rules and the underlying Bloom filter cascade, using synthetic hosts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from closebook.llm.bloom_cascade import BloomCascade
from closebook.llm.url_filter import classify_urls
from tests.llm.support import (
    to_multiset,
    collect_sorted_by_id,
    get_executed_plan,
    table,
    with_colliding_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr(
        "concat('key', id) AS key", "id % 20 = 0 AS listed"
    )
    cascade = BloomCascade.build(universe_df.filter("listed"), universe_df)
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(
            BloomCascade(cascade.levels[:1]).contains(F.col("key")) != F.col("listed")
        ).count()
        > 100
    )
    assert (
        universe_df.filter(cascade.contains(F.col("key")) != F.col("listed")).count()
        == 0
    )
    assert 64 * sum(len(level.words) for level in cascade.levels) < 20 * 3000


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        ("net", "/", "block"),
        ("Shop.NET", "/en/", "allow"),
        ("org", None, "block"),
        (None, "/", "block"),
    ]
    rules += [
        ("a.com", "/", "allow"),
        ("a.com", "/", "block"),
        ("com", "/ab", "allow"),
        ("ne", "t/", "allow"),
    ]
    expected = {
        "HTTP://WWW.Shop.net/en/A?x=/y#z": (
            "www.shop.net",
            "/en/A",
            "shop.net/en/",
            "allow",
        ),
        "http://shop.net/EN/": ("shop.net", "/EN/", "net/", "block"),
        "http://myshop.net/en/": ("myshop.net", "/en/", "net/", "block"),
        "http://shop.net?next=/en/": ("shop.net", "", None, "allow"),
        "http://shop.net:80/": ("shop.net:80", "/", None, "allow"),
        "http://É.org#/a": ("É.org", "", "org", "block"),
        "http://a.com/abc": ("a.com", "/abc", "a.com/", "block"),
        "x://one.io/\n://two.net/": ("one.io", "/\n://two.net/", None, "allow"),
        "http://net/" + "a/" * 100_000: ("net", "/" + "a/" * 100_000, "net/", "block"),
        "shop.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        with_colliding_columns(pages(spark, [*expected] * 2)),
        table(spark, rules, RULES_SCHEMA),
    )
    expected_rows = [(url, *outcome) for url, outcome in expected.items()]
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected_rows * 2)
    assert classified_df.first()["key"] == "mine"
    assert not re.search("Join|Exchange|Python", get_executed_plan(classified_df))


@pytest.mark.parametrize("rules_per_pass", [1000, 80])
def test_classification_matches_brute_force_on_random_rules(spark, rules_per_pass):
    rng = random.Random(3)

    def generate_host_and_path(max_depth):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_depth)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [generate_host_and_path(5) for _ in range(3000)]

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return ("".join(rule), rules[rule]) if rule else (None, "block")

    rules_df = table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    pages_df = pages(spark, [f"https://{host}{path}" for host, path in url_parts])
    classified_df = classify_urls(
        pages_df, rules_df, default="block", rules_per_pass=rules_per_pass
    )
    assert [(row.rule, row.verdict) for row in collect_sorted_by_id(classified_df)] == [
        find_longest_match(*parts) for parts in url_parts
    ]


def test_generates_path_keys_only_for_hosts_with_rules(spark, monkeypatch):
    rules = [
        ("ruled.org", "/" + "p" * length, "block" if length % 2 else "allow")
        for length in range(40)
    ]
    unmatched_urls = [f"http://www.site{i}.org/" + "p" * 50 for i in range(500)]
    matched_urls = [
        "http://www.ruled.org/" + "p" * length + "é" for length in range(50)
    ]
    universe_sizes = []
    original_build = BloomCascade.build

    def build_spy(listed, universe):
        universe_sizes.append(universe.count())
        return original_build(listed, universe)

    monkeypatch.setattr(BloomCascade, "build", build_spy)
    classified_df = classify_urls(
        pages(spark, [*matched_urls, *unmatched_urls, None]),
        table(spark, rules, RULES_SCHEMA),
    )
    longest_matches = [rules[min(length, 39)] for length in range(50)]
    expected = [(host + path, verdict) for host, path, verdict in longest_matches] + [
        (None, "allow")
    ] * 501
    assert [
        (row.rule, row.verdict) for row in collect_sorted_by_id(classified_df)
    ] == expected
    assert max(universe_sizes) <= len(matched_urls) * len(rules)
    assert not re.search("Join|Exchange|Python", get_executed_plan(classified_df))


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            pages(spark, []), table(spark, [("net", "/", "allow")], RULES_SCHEMA)
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        pages(spark, ["a://b.net/"]), table(spark, [], RULES_SCHEMA)
    )
    assert unmatched_df.first()[2:] == ("b.net", "/", None, "allow")


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        classify_urls(
            pages(spark, []), table(spark, [("net", "/", "deny")], RULES_SCHEMA)
        )
