"""Fellegi-Sunter match probabilities, fitted by expectation maximisation.

Spark aggregates all candidate pairs into counts per comparison pattern, of which there are a few
dozen at most. The fit then needs only those counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

#: The comparison level of each field in a record pair, such as "same".
ComparisonPattern = tuple[str, ...]

#: The level of a field that is missing from either record. It does not affect the match odds.
MISSING_LEVEL = "missing"


def estimate_match_probabilities(
    pattern_counts: Mapping[ComparisonPattern, int],
    u_probabilities: Sequence[Mapping[str, float]],
    total_pairs: float,
    tolerance: float = 1e-9,
) -> dict[ComparisonPattern, float]:
    """Estimate the match probability of each comparison pattern.

    `u_probabilities` gives, per field, the probability of each level among non-matches, and
    `total_pairs` is the number of possible record pairs. The m probabilities (level frequencies
    among true matches) and the number of matches are fitted iteratively, starting by treating every
    candidate as a match and stopping when no probability changes by more than `tolerance`.
    """
    probabilities = dict.fromkeys(pattern_counts, 1.0)
    max_delta = math.inf
    while max_delta > tolerance:
        previous = dict(probabilities)
        expected_matches = {
            pattern: pattern_counts[pattern] * probabilities[pattern]
            for pattern in pattern_counts
        }
        prior_odds = (sum(expected_matches.values()) + 1) / (total_pairs + 1)
        bayes_factors = [
            _compute_bayes_factors(expected_matches, i, levels)
            for i, levels in enumerate(u_probabilities)
        ]
        for pattern in pattern_counts:
            factors = (bayes_factors[i][level] for i, level in enumerate(pattern))
            odds = prior_odds * math.prod(factors)
            probabilities[pattern] = odds / (1 + odds)
        max_delta = max(
            (
                abs(probabilities[pattern] - previous[pattern])
                for pattern in pattern_counts
            ),
            default=0,
        )
    return probabilities


def _compute_bayes_factors(
    expected_matches: Mapping[ComparisonPattern, float],
    field_index: int,
    u_probabilities: Mapping[str, float],
) -> dict[str, float]:
    """Return the Bayes factor (m / u) for each comparison level of a field."""
    smoothed_counts = {
        level: 0.5
        + sum(
            count
            for pattern, count in expected_matches.items()
            if pattern[field_index] == level
        )
        for level in u_probabilities
    }
    factors = {
        level: smoothed_counts[level]
        / sum(smoothed_counts.values())
        / u_probabilities[level]
        for level in u_probabilities
    }
    return factors | {MISSING_LEVEL: 1.0}
