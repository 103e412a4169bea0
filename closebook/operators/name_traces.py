"""Name signatures for an overlap join, describing what two names must share to reach a given score.

All bounds follow from one property of the similarity ratio R. At R = r, texts of lengths m and n
are at most (1 - r)(m + n) edits apart, and at most m(1 - r / (2 - r)) characters of the first are
missing from the second. A comparison with weight w requires r = threshold / w. If that exceeds 1,
the comparison cannot reach the threshold and its tolerance is negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.grams import ngram_set, letter_mask
from closebook.operators.name_score import (
    PARTIAL_WEIGHT,
    LONG_PARTIAL_LENGTH_RATIO,
    TOKEN_REORDER_WEIGHT,
    SCORE_DECIMALS,
)

# Number of n-grams ranked by frequency. The rest are treated as rare, which costs time but loses no matches.
MAX_RANKED_NGRAMS = 5000

# SQL for each signature: its role, the text to compare (null if it duplicates another), the source
# text for its n-grams, and the n-gram width. ``sorted`` holds the name's sorted words, and ``once``
# holds them deduplicated. Bigrams do not depend on word order.
_SIGNATURE_SPECS = (
    "'similar', name, padded, 2",
    "'similar', nullif(once, sorted), padded, 2",
    "'inner', name, name, 3",
    "'inner', nullif(sorted, name), sorted, 3",
    "'inner', nullif(once, sorted), once, 3",
    "'outer', name, concat_ws(' ', '', array_distinct(array(name, sorted, once)), ''), 3",
)


def count_frequent_ngrams(names_df: DataFrame) -> dict[str, int]:
    """Return the most frequent bigrams and trigrams with their counts, in ascending order of frequency."""
    counts_df = (
        names_df.selectExpr(
            "concat(' ', name, ' ') AS padded",
            "explode(sequence(1, length(name) + 1)) AS start",
        )
        .selectExpr(
            "explode(array(substr(padded, start, 2), substr(padded, start - 1, 3))) AS gram"
        )
        .groupBy("gram")
        .count()
    )
    top_ngrams = (
        counts_df.orderBy(F.desc("count"), "gram")
        .limit(MAX_RANKED_NGRAMS)
        .toArrow()
        .to_pylist()
    )
    return {row["gram"]: row["count"] for row in reversed(top_ngrams)}


def build_signatures(names_df: DataFrame, ngram_counts: dict[str, int]) -> DataFrame:
    """Expand (name, on_left, ...) rows into one row per signature, with tokens and n-gram and letter bitmasks."""
    signatures_df = (
        names_df.selectExpr(
            "*",
            "sort_array(split(name, ' ')) AS words",
            "concat(' ', name, ' ') AS padded",
        )
        .selectExpr(
            "*",
            "concat_ws(' ', words) AS sorted",
            "concat_ws(' ', array_distinct(words)) AS once",
        )
        .selectExpr(
            "*",
            f"stack({len(_SIGNATURE_SPECS)}, {', '.join(_SIGNATURE_SPECS)}) AS (role, text, source, width)",
        )
        .filter("text IS NOT NULL")
        .withColumns(
            {
                "grams": ngram_set("source", "width", list(ngram_counts)),
                "letters": letter_mask("text"),
            }
        )
    )
    return signatures_df.selectExpr(
        *names_df.columns,
        "monotonically_increasing_id() AS id",
        "role",
        # 'similar' signatures join with each other, and 'inner' ones join with the other side's 'outer' ones.
        "CASE WHEN role = 'similar' THEN 0L WHEN (role = 'inner') = on_left THEN 1 ELSE 2 END AS bucket",
        # All-ones or all-zeros masks: whether the prefilter counts bits unique to this text, and to the other text.
        "IF(role = 'outer', 0L, -1L) AS counts_own",
        "IF(role = 'inner', 0L, -1L) AS counts_partner",
        "length(name) AS length",
        "length(text) AS span",
        "text = name AS as_written",
        "IF(text = once, size(array_distinct(words)), NULL) AS distinct_words",
        "array_min(transform(words, word -> length(word))) AS shortest_word",
        "grams.tokens",
        *(
            f"{mask}.{half} AS {mask}_{half}"
            for mask in ("grams", "letters")
            for half in ("low", "high")
        ),
    )


def mismatch_tolerance(threshold: float) -> Column:
    """Return how much of a signature can be missing from a match that scores at least ``threshold``.

    The struct has ``letters_allowed`` and ``grams_allowed`` for ``bitmask_prefilter``, and ``slack`` for the
    overlap join.
    """
    # Stay just below the threshold so that rounding and floating-point error cannot drop a candidate.
    min_ratio = (threshold - 10**-SCORE_DECIMALS) / 100
    # An outer text allows any number of missing tokens, but is only needed if an inner one can reach the threshold.
    outer_sql = _tolerance_struct_sql(
        "0" if min_ratio <= TOKEN_REORDER_WEIGHT else "-1", "0", "size(tokens)"
    )
    return F.expr(
        f"CASE role WHEN 'similar' THEN {_similarity_tolerance_sql(min_ratio)} WHEN 'inner' THEN {_substring_tolerance_sql(min_ratio)} ELSE {outer_sql} END"
    )


def bitmask_prefilter() -> Column:
    """Return a predicate rejecting pairs that exceed their combined bitmask tolerance or the length ratio limit.

    A bit set in only one mask proves that a letter or n-gram is missing, so this never rejects
    a true match. Extra letters and n-grams in an outer text are not counted.
    """

    def mismatch_count_sql(mask_column: str) -> str:
        counted_bits = f"(left_{mask_column} & left_counts_own) | (~left_{mask_column} & left_counts_partner)"
        return (
            f"bit_count((left_{mask_column} ^ right_{mask_column}) & ({counted_bits}))"
        )

    within_tolerance = (
        f"{mismatch_count_sql(f'{mask}_low')} + {mismatch_count_sql(f'{mask}_high')} <= left_{mask}_allowed + right_{mask}_allowed"
        for mask in ("letters", "grams")
    )
    within_length_ratio = f"greatest(left_length, right_length) <= {LONG_PARTIAL_LENGTH_RATIO} * least(left_length, right_length)"
    return F.expr(" AND ".join([*within_tolerance, within_length_ratio]))


def _similarity_tolerance_sql(min_ratio: float) -> str:
    # Each text contributes its share of the pair's edit budget, and an edit affects three bigrams across both texts.
    max_edits = f"(span * {1 - min_ratio}D + 0.001)"
    return _tolerance_struct_sql(
        max_edits, f"3 * {max_edits}", _max_missing_sql(min_ratio, times=2)
    )


def _substring_tolerance_sql(min_ratio: float) -> str:
    def window_tolerance_sql(ratio: float) -> tuple[str, str]:
        # Each edit breaks two trigrams, and a missing character breaks one more.
        return (
            _max_missing_sql(ratio),
            f"2 * floor(span * {2 * (1 - ratio)}D) + {_max_missing_sql(ratio)}",
        )

    # A token set comparison can only drop whole words, plus the trigrams that span two words.
    budget = _max_missing_sql(min_ratio / TOKEN_REORDER_WEIGHT)
    max_dropped = f"IF(distinct_words IS NULL, NULL, IF({budget} BETWEEN 0 AND shortest_word, 0, {budget}))"
    token_set_limits = max_dropped, f"{max_dropped} + distinct_words - 1"
    original_limits = window_tolerance_sql(min_ratio / PARTIAL_WEIGHT)
    sorted_limits = window_tolerance_sql(
        min_ratio / PARTIAL_WEIGHT / TOKEN_REORDER_WEIGHT
    )
    letters, trigrams = (
        f"greatest(IF(as_written, {original_limit}, {sorted_limit}), {token_set_limit})"
        for original_limit, sorted_limit, token_set_limit in zip(
            original_limits, sorted_limits, token_set_limits
        )
    )
    return _tolerance_struct_sql(letters, trigrams, trigrams)


def _max_missing_sql(ratio: float, times: int = 1) -> str:
    return f"floor(span * {times * (1 - ratio / (2 - ratio))}D)"


def _tolerance_struct_sql(letters: str, ngrams: str, slack: str) -> str:
    return f"named_struct('letters_allowed', float({letters}), 'grams_allowed', float({ngrams}), 'slack', int({slack}))"
