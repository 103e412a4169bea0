"""Score the similarity of two normalised company names, from 0 to 100.

R is the longest common subsequence (LCS) ratio, and P is the partial ratio: the shorter text's best R
against a window of the longer. The score is the maximum of R(names) and, depending on the lengths:

* similar lengths: R of the sorted tokens, or the best R among the shared tokens and each name rewritten
  with those tokens first (the token set ratio); both are weighted by ``TOKEN_REORDER_WEIGHT``.
* dissimilar lengths: P(names), or ``TOKEN_REORDER_WEIGHT`` times P of the sorted tokens, taken as 100 if any
  token is shared; both are weighted by ``PARTIAL_WEIGHT``, or ``LONG_PARTIAL_WEIGHT`` for extreme length ratios.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.subsequence import lcs_ratio, partial_ratio

# Weights for the token and partial comparisons, and the length ratios at which the two partial weights apply.
TOKEN_REORDER_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
LONG_PARTIAL_WEIGHT = 0.6
PARTIAL_LENGTH_RATIO = 1.5
LONG_PARTIAL_LENGTH_RATIO = 8
# Scores are rounded to this many decimal places before comparison with each other or with thresholds.
SCORE_DECIMALS = 6
SHARED_WORD_SCORE = round(100 * TOKEN_REORDER_WEIGHT * PARTIAL_WEIGHT, SCORE_DECIMALS)


def round_score(score_col: str = "score") -> Column:
    """Round the score column to remove floating-point noise."""
    return F.round(score_col, SCORE_DECIMALS)


def with_name_score(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add a similarity ``score`` for two columns of normalised names. A null or empty name scores 0."""
    tokenized = pairs.selectExpr(
        "*",
        f"sort_array(split({left_col}, ' ')) AS _left",
        f"sort_array(split({right_col}, ' ')) AS _right",
        f"IF({left_col} != '' AND {right_col} != '',"
        f" try_divide(greatest(length({left_col}), length({right_col})), least(length({left_col}), length({right_col}))),"
        " NULL) AS _stretch",
    ).selectExpr(
        "*",
        "array_intersect(_left, _right) AS _shared",
        f"_stretch < {PARTIAL_LENGTH_RATIO} AS _similar",
    )

    def when_similar_length(expr: str) -> Column:
        return F.expr(f"IF(_similar, {expr}, NULL)")

    def when_dissimilar_length(expr: str, condition: str = "true") -> Column:
        return F.expr(f"IF(NOT _similar AND {condition}, {expr}, NULL)")

    # Inapplicable or redundant comparisons receive a null input and are skipped.
    sorted_tokens = [f"concat_ws(' ', {side})" for side in ("_left", "_right")]
    distinct_tokens = [
        f"concat_ws(' ', array_distinct({side}))" for side in ("_left", "_right")
    ]
    shared_tokens_first = [
        f"concat_ws(' ', _shared, array_except({side}, _shared))"
        for side in ("_left", "_right")
    ]
    has_duplicate_tokens = (
        "size(array_union(_left, _right)) < size(_left) + size(_right)"
    )
    with_ratios = tokenized.withColumns(
        {
            "_direct": lcs_ratio(left_col, right_col),
            "_sorted": lcs_ratio(*map(when_similar_length, sorted_tokens)),
            "_regrouped": lcs_ratio(*map(when_similar_length, shared_tokens_first)),
            "_window": partial_ratio(when_dissimilar_length(left_col), right_col),
            "_sorted_window": partial_ratio(
                *(
                    when_dissimilar_length(expr, "size(_shared) = 0")
                    for expr in sorted_tokens
                )
            ),
            "_distinct_window": partial_ratio(
                *(
                    when_dissimilar_length(
                        expr, f"size(_shared) = 0 AND {has_duplicate_tokens}"
                    )
                    for expr in distinct_tokens
                )
            ),
        }
    )
    shared_length = "length(concat_ws(' ', _shared))"
    min_distinct_length = (
        f"least(length({distinct_tokens[0]}), length({distinct_tokens[1]}))"
    )
    shared_token_ratio = (
        f"200 * {shared_length} / ({shared_length} + {min_distinct_length})"
    )
    partial_token_ratio = (
        "IF(size(_shared) > 0, 100, greatest(_sorted_window, _distinct_window))"
    )
    score_expr = f"""greatest(_direct, CASE
        WHEN _similar THEN {TOKEN_REORDER_WEIGHT}D * greatest(_sorted, _regrouped, {shared_token_ratio})
        WHEN NOT _similar THEN IF(_stretch > {LONG_PARTIAL_LENGTH_RATIO}, {LONG_PARTIAL_WEIGHT}D, {PARTIAL_WEIGHT}D)
            * greatest(_window, {TOKEN_REORDER_WEIGHT}D * {partial_token_ratio}) END)"""
    return with_ratios.select(*pairs.columns, F.expr(score_expr).alias("score"))
