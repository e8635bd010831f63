"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A pattern is a combination of lengths that fits in one bin. The LP chooses how often to use each
pattern so that every length is covered with the fewest bins. It is solved by multiplicative
weights: the price of a length rises while its demand is not covered, and the usage of a pattern
grows while its value exceeds the cost of a bin. A knapsack subproblem generates the highest-value
patterns at the current prices. The solution is then rounded, and the remaining items are packed by
best fit decreasing.

The running time and the size of the plan depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]

# Sensitivity to differences in pattern value (inverse temperature) for each round. The final
# rounds eliminate patterns that waste as little as one token in a thousand.
_SHARPNESS_SCHEDULE = np.geomspace(5, 150, 40)
_UPDATES_PER_ROUND = 40
_PRICE_LEARNING_RATE = 0.05
# A pattern's initial usage and pruning threshold, relative to the count of its rarest length.
_INITIAL_PATTERN_USAGE = 0.02
_MIN_PATTERN_USAGE = 1e-4
_ROUNDING_PASSES = 3


def plan_bins(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of bins per pattern, such that every item has exactly one slot.

    ``histogram[n]`` is the number of items of length n, from 1 up to the capacity
    ``len(histogram) - 1``. The plan never uses more bins than best fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    fixed_bins: Counter[Pattern] = Counter()
    best_plan = best_fit_decreasing(remaining, fixed_bins)
    for _ in range(_ROUNDING_PASSES):
        if remaining.any():
            fixed_bins += _round_solution(solve_relaxation(remaining), remaining)
            best_plan = min(
                best_fit_decreasing(remaining, fixed_bins), best_plan, key=Counter.total
            )
    return best_plan


def solve_relaxation(histogram: np.ndarray) -> dict[Pattern, float]:
    """Solve the LP relaxation, returning a near-optimal fractional bin count per pattern."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram).tolist()
    prices = np.arange(capacity + 1) / capacity
    usage = {(n,) * (capacity // n): histogram[n] / (capacity // n) for n in lengths}
    # With equal prices per token, all full bins tie. Jitter lets the knapsack explore all of them.
    rng = np.random.default_rng(0)

    for sharpness in _SHARPNESS_SCHEDULE:
        for pattern in find_best_patterns(
            prices * rng.normal(1, 0.002, len(prices)), lengths
        ):
            usage.setdefault(
                pattern,
                _INITIAL_PATTERN_USAGE * _max_bins_for_pattern(pattern, histogram),
            )
        patterns, bin_counts = list(usage), np.array(list(usage.values()))
        item_lengths = np.fromiter(chain.from_iterable(patterns), np.intp)
        pattern_sizes = [len(pattern) for pattern in patterns]
        pattern_indices = np.arange(len(patterns)).repeat(pattern_sizes)

        for _ in range(_UPDATES_PER_ROUND):
            coverage = np.bincount(
                item_lengths, bin_counts[pattern_indices], capacity + 1
            )
            shortage = (
                np.clip(np.log((histogram + 1e-9) / (coverage + 1e-9)), -8, 8)
                / sharpness
            )
            prices *= np.exp(_PRICE_LEARNING_RATE * shortage)
            # Applying the shortage directly to the values keeps the two updates from oscillating.
            pattern_values = np.bincount(
                pattern_indices, (prices * np.exp(shortage))[item_lengths]
            )
            bin_counts *= np.exp(np.clip(sharpness * (pattern_values - 1), -1, 1))

        min_demand = np.minimum.reduceat(
            histogram[item_lengths], np.cumsum(pattern_sizes) - pattern_sizes
        )
        active = np.flatnonzero(
            bin_counts * pattern_sizes > _MIN_PATTERN_USAGE * min_demand
        )
        usage = {patterns[i]: bin_counts[i] for i in active}
    return usage


def find_best_patterns(prices: np.ndarray, lengths: list[int]) -> list[Pattern]:
    """Return the highest-value pattern containing each length. ``lengths`` must be ascending."""
    capacity = len(prices) - 1
    sizes = np.array(lengths)
    num_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    best_value = np.zeros(capacity + 1)
    best_length = [0] * (capacity + 1)
    for free_space in range(lengths[0], capacity + 1):
        candidates = sizes[: num_feasible[free_space]]
        candidate_values = prices[candidates] + best_value[free_space - candidates]
        best_index = candidate_values.argmax()
        best_value[free_space], best_length[free_space] = (
            candidate_values[best_index],
            lengths[best_index],
        )

    def reconstruct_pattern(length: int) -> Pattern:
        pattern, free_space = [length], capacity - length
        while best_length[free_space]:
            pattern.append(best_length[free_space])
            free_space -= best_length[free_space]
        return tuple(sorted(pattern, reverse=True))

    return [reconstruct_pattern(length) for length in lengths]


def _max_bins_for_pattern(pattern: Pattern, histogram: np.ndarray) -> float:
    """Return the fractional number of bins that the available items can fill with this pattern."""
    return min(histogram[length] / pattern.count(length) for length in set(pattern))


def _round_solution(
    usage: dict[Pattern, float], remaining: np.ndarray
) -> Counter[Pattern]:
    """Round the bin counts down, then round up those with the largest fractional parts.

    Counts are capped by the items available in ``remaining``, which is decremented in place.
    """
    bins: Counter[Pattern] = Counter()
    by_fraction = sorted(usage, key=lambda pattern: -(usage[pattern] % 1))
    candidates = [
        (pattern, int(usage[pattern])) for pattern in usage if usage[pattern] >= 1
    ]
    candidates += [(pattern, 1) for pattern in by_fraction if usage[pattern] % 1 > 0.1]
    for pattern, target_count in candidates:
        if count := min(target_count, int(_max_bins_for_pattern(pattern, remaining))):
            bins[pattern] += count
            np.subtract.at(remaining, list(pattern), count)
    return bins


def best_fit_decreasing(
    histogram: np.ndarray, open_bins: Counter[Pattern]
) -> Counter[Pattern]:
    """Pack items, longest first, into the fullest bins they fit, filling identical bins in bulk."""
    capacity = len(histogram) - 1
    bins = sorted(
        (capacity - sum(pattern), pattern, count)
        for pattern, count in open_bins.items()
    )
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            best_index = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(best_index) if bins[best_index:] else (capacity, (), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // items_per_bin)
            insort(
                bins,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    bins_used,
                ),
            )
            if pattern and bins_used < count:
                insort(bins, (free_space, pattern, count - bins_used))
            remaining -= bins_used * items_per_bin
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in bins:
        plan[tuple(sorted(pattern, reverse=True))] += count
    return plan
