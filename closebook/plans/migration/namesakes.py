"""Pair legacy codes with homonym groups (identically named customers) without emitting every pair.

For a common name, both the customer count and the code count grow with the tables. Within a group, only the business
id distinguishes customers, so all those whose id is dissimilar to the code's produce equivalent pairs. The highest
``client_id`` would win the tie-break, so it represents them all, with their count as its ``weight``.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.grams import ngram_set
from closebook.operators.skew import tiled_join
from closebook.scratch import materialize, materialize_all

# Business ids with an edit distance above this are treated as different companies.
MAX_ID_EDITS = 5

# Most id pairs only need a cheap bit count, so tiles can be large.
_IDS_PER_TILE = 5000
_DIGIT_BIGRAMS = ["".join(pair) for pair in product(" 0123456789", repeat=2)]


def assign_homonym_groups(homonyms: DataFrame) -> DataFrame:
    """Add the group key ``crowd``, group ``size`` and ``rank`` by descending id to each (client_id, customer)."""
    group_window = Window.partitionBy("crowd")
    keyed = homonyms.withColumn(
        "crowd",
        F.expr("IF(customer.business_id IS NULL, '-', '+') || customer.spelling"),
    )
    return keyed.withColumns(
        {
            "rank": F.row_number().over(group_window.orderBy(F.desc("client_id"))),
            "size": F.count("*").over(group_window),
        }
    )


def generate_homonym_pairs(
    code_groups: DataFrame, members: DataFrame, labelled_pairs: DataFrame | None = None
) -> DataFrame:
    """Add ``client_id``, ``customer`` and ``weight`` to the materialized ``code_groups`` (cdcli, code, crowd, ...).

    ``code_groups`` maps codes to homonym groups, and ``members`` is the materialized output of
    ``assign_homonym_groups``. A member gets its own row if its business id is similar to the code's or the pair
    is in ``labelled_pairs`` (cdcli, client_id). One additional weighted row represents the remaining members.
    """
    keys = code_groups.columns
    explicit_pairs = _join_similar_business_ids(code_groups, members).select(
        *keys, "rank"
    )
    if labelled_pairs is not None:
        labelled_members = labelled_pairs.join(members, "client_id").select(
            "cdcli", "crowd", "rank"
        )
        explicit_pairs = explicit_pairs.unionByName(
            code_groups.join(labelled_members, ["cdcli", "crowd"])
        )
    ranks = code_groups.unionByName(
        materialize(explicit_pairs), allowMissingColumns=True
    )
    explicit_ranks = ranks.groupBy(*keys).agg(F.expr("collect_set(rank) AS taken"))
    with_representative = explicit_ranks.withColumn(
        "rest", F.expr("array_min(array_except(sequence(1, size(taken) + 1), taken))")
    )
    selected_ranks = with_representative.selectExpr(
        *keys, "rest", "size(taken) AS apart", "array_append(taken, rest) AS ranks"
    )
    return (
        selected_ranks.selectExpr(*keys, "rest", "apart", "explode(ranks) AS rank")
        .join(members, ["crowd", "rank"])
        .selectExpr(
            *keys, "client_id", "customer", "IF(rank = rest, size - apart, 1) AS weight"
        )
    )


def _join_similar_business_ids(code_groups: DataFrame, members: DataFrame) -> DataFrame:
    """Join each code to the group members whose business id is within ``MAX_ID_EDITS`` edits of its own."""

    def with_bigram_bitmasks(df: DataFrame, side: str) -> DataFrame:
        bigrams = ngram_set(
            F.expr(f"concat_ws('', ' ', {side}.business_id, ' ')"),
            F.lit(2),
            _DIGIT_BIGRAMS,
        )
        with_bigrams = df.filter(f"{side}.business_id IS NOT NULL").withColumn(
            "grams", bigrams
        )
        return with_bigrams.selectExpr(
            *df.columns, f"grams.low AS {side}_low", f"grams.high AS {side}_high"
        )

    # One edit changes at most two bigrams, so this prefilter has no false negatives.
    prefilter = " AND ".join(
        f"bit_count({left}_low & ~{right}_low) + bit_count({left}_high & ~{right}_high) <= {2 * MAX_ID_EDITS}"
        for left, right in (("code", "customer"), ("customer", "code"))
    )
    join_inputs = materialize_all(
        with_bigram_bitmasks(code_groups, "code"),
        with_bigram_bitmasks(members.select("crowd", "rank", "customer"), "customer"),
    )
    pairs = tiled_join(*join_inputs, "crowd", _IDS_PER_TILE)
    return pairs.filter(
        f"{prefilter} AND levenshtein(code.business_id, customer.business_id) <= {MAX_ID_EDITS}"
    )
