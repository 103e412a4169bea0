"""Brute-force reference implementations of fuzzy name matching and Holt's linear trend model."""

import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np


def normalize(name: str | None) -> str | None:
    if name is None:
        return None
    text = "".join(
        char.upper() for char in unicodedata.normalize("NFKD", name) if char.isascii()
    )
    for noise_token in (".", " SARL", " SAS", " SA", " ET FILS", " EURL"):
        text = "".join(text.split(noise_token))
    return " ".join(text.split())


def lcs_length_dp(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for index, char_b in enumerate(b):
            row.append(
                prev_row[index] + 1
                if char_a == char_b
                else max(row[index], prev_row[index + 1])
            )
    return row[-1]


@cache
def _char_position_masks(text: str) -> dict[str, int]:
    return {
        char: sum(1 << index for index, other in enumerate(text) if other == char)
        for char in set(text)
    }


def lcs_length(a: str, b: str) -> int:
    """Return the LCS length using the bit-parallel Allison-Dix algorithm, fast enough for all-pairs matching."""
    masks, row = _char_position_masks(a), 0
    for char in b:
        candidate_bits = row | masks.get(char, 0)
        row = candidate_bits & (candidate_bits ^ (candidate_bits - (row << 1 | 1)))
    return row.bit_count()


def ratio(a: str, b: str) -> float:
    return 200 * lcs_length(a, b) / (len(a) + len(b)) if a and b else 0.0


def partial_ratio(a: str, b: str) -> float:
    def best_window_ratio(shorter: str, longer: str) -> float:
        if len(shorter) > len(longer):
            return 0.0
        windows = [longer[start : start + len(shorter)] for start in range(len(longer))]
        return max(
            ratio(shorter, window)
            for window in windows + [longer[:end] for end in range(1, len(shorter))]
        )

    return max(best_window_ratio(a, b), best_window_ratio(b, a)) if a and b else 0.0


def score(a: str | None, b: str | None) -> float:
    if not a or not b:
        return 0.0

    def join_sorted(*groups: Iterable[str]) -> str:
        return " ".join(token for group in groups for token in sorted(group))

    tokens_a, tokens_b = a.split(" "), b.split(" ")
    shared = set(tokens_a) & set(tokens_b)
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        variants = (
            join_sorted(shared),
            join_sorted(shared, set(tokens_a) - shared),
            join_sorted(shared, set(tokens_b) - shared),
        )
        pairs = [
            (join_sorted(tokens_a), join_sorted(tokens_b)),
            *combinations(variants, 2),
        ]
        return max(ratio(a, b), 0.95 * max(ratio(*pair) for pair in pairs))
    pairs = {
        (join_sorted(tokens_a), join_sorted(tokens_b)),
        (join_sorted(set(tokens_a)), join_sorted(set(tokens_b))),
    }
    token_score = 100 if shared else max(partial_ratio(*pair) for pair in pairs)
    return max(
        ratio(a, b),
        (0.9 if length_ratio <= 8 else 0.6)
        * max(partial_ratio(a, b), 0.95 * token_score),
    )


def best_matches(
    wanted: Iterable[str | None],
    master: Iterable[tuple[int, str | None]],
    threshold: float = 85,
) -> dict[str, tuple[int, float]]:
    """Map each name in ``wanted`` to the (id, score) of its best master match, omitting scores below ``threshold``."""
    max_id_by_name = {name: customer_id for customer_id, name in sorted(master) if name}
    matches = {}
    for name in filter(None, set(wanted)):
        best = (
            name
            if name in max_id_by_name
            else max(
                max_id_by_name,
                key=lambda candidate: round(score(name, candidate), 6),
                default=None,
            )
        )
        if round(score(name, best), 6) >= threshold:
            matches[name] = max_id_by_name[best], score(name, best)
    return matches


def run_holt_smoothing(
    series: Sequence[float], alpha: float, beta: float, level: float, trend: float
) -> tuple[np.ndarray, float, float]:
    """Return the one-step-ahead forecast errors and the final level and trend."""
    errors = []
    for observation in series:
        errors.append(observation - level - trend)
        prev_level = level
        level = alpha * observation + (1 - alpha) * (level + trend)
        trend = beta * (level - prev_level) + (1 - beta) * trend
    return np.array(errors), level, trend


def grid_search_holt_sse(series: Sequence[float]) -> float:
    """Return the minimum sum of squared errors over alpha and beta in steps of 0.1, with beta <= alpha."""
    sse_values = []
    for alpha, beta in ((a / 10, b / 10) for a in range(11) for b in range(a + 1)):
        errors = run_holt_smoothing(series, alpha, beta, 0, 0)[0]
        design_matrix = np.array(
            [
                run_holt_smoothing([0] * len(series), alpha, beta, *initial_state)[0]
                for initial_state in ((1, 0), (0, 1))
            ]
        ).T
        initial_state = np.linalg.lstsq(design_matrix, -errors)[0]
        sse_values.append(
            np.square(run_holt_smoothing(series, alpha, beta, *initial_state)[0]).sum()
        )
    return min(sse_values)
