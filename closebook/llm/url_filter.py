"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.bloom_cascade import MAX_FILTER_KEYS, BloomCascade
from closebook.llm.columns import ascii_lower, constant
from closebook.scratch import materialize, materialize_measured

VERDICTS = ("allow", "block")
# Rules are hash-partitioned across passes, so leave headroom for uneven batch sizes.
RULES_PER_PASS = MAX_FILTER_KEYS * 9 // 10

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Probing up to this many path prefixes is faster than building a cascade to prefilter hosts.
_FEW_PATH_LENGTHS = 4


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page using ``rules`` (host, path, verdict).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match takes precedence, with ties broken by the longer host. A rule with conflicting
    verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL's candidate keys are its host suffixes concatenated with its path prefixes, limited to the
    shapes (host label count, path length) found in the rules. The URLs are scanned to build a cascade
    that is exact for those keys, so ``pages`` must be deterministic. If rule paths have many distinct
    lengths, a host cascade first prunes the suffixes that have no rules. Assigning verdicts requires
    no join or shuffle, so it tolerates host skew. More than ``rules_per_pass`` rules are applied in
    multiple passes.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Rules
    without a host or verdict are ignored, and a null rule path matches every path. Keys per URL are
    bounded by the number of rule shapes, regardless of URL length. Duplicate pages are each classified,
    empty input returns no rows, and existing columns with the output names are overwritten.
    """
    rule_keys, metrics = materialize_measured(
        _build_rule_keys(rules), rules="count(*)", unknown="max(unknown_verdict)"
    )
    if invalid_verdicts := {default, metrics["unknown"]} - {None, *VERDICTS}:
        raise ValueError(
            f"A verdict must be allow or block, got {invalid_verdicts.pop()!r}"
        )
    url = F.coalesce(url_col, F.lit(""))
    classified = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(default),
        }
    )
    num_passes = -(-metrics["rules"] // rules_per_pass)
    for pass_index in range(num_passes):
        rule_batch = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        classified = _apply_rules(
            materialize(classified) if pass_index else classified, rule_batch
        )
    return classified


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per distinct matchable rule, with its key, its shape and whether it blocks."""
    cleaned = rules.select(
        ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_rules = cleaned.dropna().filter(
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return valid_rules.groupBy(
        F.concat("host", "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.char_length("path").alias("path_length"),
    ).agg(
        F.bool_or(F.col("verdict") == "block").alias("blocks"),
        F.max(F.when(~F.col("verdict").isin(*VERDICTS), F.col("verdict"))).alias(
            "unknown_verdict"
        ),
    )


def _candidate_url_keys(pages: DataFrame, rule_keys: DataFrame) -> Column:
    """Build each page's candidate rule keys by concatenating its host suffixes with its path prefixes."""
    shape_rows = (
        rule_keys.groupBy("labels")
        .agg(F.collect_set("path_length").alias("path_lengths"))
        .collect()
    )
    shapes = constant(
        [row.asDict() for row in shape_rows],
        "array<struct<labels: int, path_lengths: array<int>>>",
    )

    def get_host_suffix(shape: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )

    def build_keys(shape: Column) -> Column:
        prefix_lengths = F.filter(
            shape["path_lengths"], lambda length: length <= F.octet_length("path")
        )
        return F.transform(
            prefix_lengths,
            lambda length: F.concat(get_host_suffix(shape), F.left("path", length)),
        )

    if any(len(row.path_lengths) > _FEW_PATH_LENGTHS for row in shape_rows):
        domains = pages.select(
            F.explode(F.transform(shapes, get_host_suffix)).alias("key")
        )
        host_filter = BloomCascade.build(
            rule_keys.select(F.substring_index("key", "/", 1).alias("key")),
            universe=domains,
        )
        shapes = F.filter(
            shapes, lambda shape: host_filter.contains(get_host_suffix(shape))
        )
    return F.flatten(F.transform(shapes, build_keys))


def _apply_rules(pages: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """Apply a bounded batch of rules, updating each page's rule and verdict if a higher-priority rule matches."""
    candidate_keys = _candidate_url_keys(pages, rule_keys)
    rule_filter = BloomCascade.build(
        rule_keys, universe=pages.select(F.explode(candidate_keys).alias("key"))
    )
    blocklist = BloomCascade.build(rule_keys.filter("blocks"), universe=rule_keys)

    def rank(key: Column, verdict: Column) -> Column:
        host_length = F.char_length(F.substring_index(key, "/", 1))
        lengths = F.char_length(key).alias("length"), host_length.alias("host_length")
        return F.struct(*lengths, key.alias("rule"), verdict.alias("verdict"))

    matches = F.filter(candidate_keys, rule_filter.contains)
    ranked = F.transform(
        matches,
        lambda key: rank(
            key, F.when(blocklist.contains(key), "block").otherwise("allow")
        ),
    )
    best_match = F.array_max(
        F.array_append(ranked, rank(F.col("rule"), F.col("verdict")))
    )
    return pages.withColumn("rule", best_match).withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")}
    )
