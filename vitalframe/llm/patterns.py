"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). A pattern is a
tuple of chunk lengths packed into one sequence. Repeat counts are fitted over all patterns of up to
three lengths that fill a sequence exactly, then rounded. Remaining chunks are packed with best-fit
decreasing. The cost depends only on the capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# The solver stops when a pass reduces the loss by less than _MIN_GAIN of the remaining loss, or
# when the loss falls below _CONVERGENCE_TOLERANCE times the histogram's weighted squared norm.
_MIN_GAIN = 1e-2
_CONVERGENCE_TOLERANCE = 1e-5


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every chunk gets exactly one slot."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan: Counter[Pattern] = Counter()
    fitted_repeats = fit_pattern_counts(counts, capacity)
    # The fit may need more chunks than exist, so patterns with the longest lengths take priority.
    for pattern in sorted(fitted_repeats, reverse=True):
        max_repeats = min(counts[length] // pattern.count(length) for length in pattern)
        if repeats := int(min(round(fitted_repeats[pattern]), max_repeats)):
            plan[pattern] = repeats
            np.subtract.at(counts, list(pattern), repeats)
    return plan + pack_best_fit_decreasing(counts, capacity)


def fit_pattern_counts(counts: np.ndarray, capacity: int) -> dict[Pattern, float]:
    """Fit non-negative repeat counts that minimise the weighted squared error to the histogram.

    Weights are proportional to length, since short leftover chunks are easy to pack. The solver is
    active-set coordinate descent. Each pass updates the active patterns, then, for every length,
    enumerates all patterns that contain it and adds the one with the steepest descent.
    """
    # Length zero represents an empty slot in a pattern and has zero weight.
    weights = np.arange(capacity + 1) / capacity
    weighted_residuals = weights * counts
    repeats: dict[Pattern, float] = {}

    def update_coordinate(pattern: Pattern) -> float:
        curvature = sum(weights[length] * pattern.count(length) for length in pattern)
        slope = sum(weighted_residuals[length] for length in pattern)
        old_repeats = repeats.pop(pattern, 0.0)
        step = max(slope / curvature, -old_repeats)
        if old_repeats + step > 0:
            repeats[pattern] = old_repeats + step
        for length in pattern:
            weighted_residuals[length] -= step * weights[length]
        return step * (2 * slope - step * curvature)

    def find_steepest_pattern(length: int) -> Pattern:
        free_space = capacity - length
        second_length = int(
            (
                weighted_residuals[: free_space // 2 + 1]
                + weighted_residuals[free_space::-1][: free_space // 2 + 1]
            ).argmax()
        )
        return tuple(
            sorted(
                filter(None, (length, second_length, free_space - second_length)),
                reverse=True,
            )
        )

    lengths = np.flatnonzero(counts)[::-1].tolist()
    gain = loss = float(weighted_residuals @ counts)
    # Accuracy beyond half a chunk per length is lost to rounding.
    target_loss = max(
        _CONVERGENCE_TOLERANCE * (weighted_residuals[:-1] @ counts[:-1]),
        weights[lengths].sum() / 4,
    )
    while gain > _MIN_GAIN * loss and loss > target_loss:
        gain = sum(map(update_coordinate, list(repeats))) + sum(
            map(update_coordinate, map(find_steepest_pattern, lengths))
        )
        loss -= gain
    return repeats


def pack_best_fit_decreasing(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing on a histogram, filling identical sequences in bulk."""
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, pattern, repeats = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(repeats, n_remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < repeats:
                insort(bins, (free_space, pattern, repeats - n_filled))
            n_remaining -= n_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for _, pattern, repeats in bins:
        if pattern:
            plan[pattern] += repeats
    return plan
