"""Plan sequence packing from a histogram of item lengths.

Implements histogram packing by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon,
2021). The cost depends on the sequence capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]
"""The sizes of the items packed into one sequence, in descending order."""


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> Counter[Pattern]:
    """Return the repeat count of each pattern such that every item is packed exactly once.

    ``histogram[size]`` is the item count for each size from 0 to the capacity. The count for size 0
    must be zero.
    """
    capacity = len(histogram) - 1
    patterns = [
        p for p in enumerate_patterns(capacity, depth) if histogram[list(p)].all()
    ]
    remaining = histogram.astype(np.int64)
    plan = _round_repeats(patterns, solve_repeats(patterns, histogram), remaining)
    return plan + _pack_first_fit_decreasing(remaining)


def enumerate_patterns(
    capacity: int, depth: int, max_size: int | None = None
) -> Iterator[Pattern]:
    """Yield every pattern of at most ``depth`` items that fills ``capacity`` exactly."""
    if not capacity:
        yield ()
    elif depth:
        for size in range(
            min(capacity, max_size or capacity), (capacity - 1) // depth, -1
        ):
            yield from (
                (size, *rest)
                for rest in enumerate_patterns(capacity - size, depth - 1, size)
            )


def solve_repeats(patterns: list[Pattern], histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts whose item usage best fits the histogram.

    The Lawson-Hanson active-set method assigns a positive value to at most one pattern per size,
    which keeps the rounding error small.
    """
    repeats = np.zeros(len(patterns))
    if not patterns:
        return repeats
    # Pad patterns with size 0, whose row in the linear system stays all zeros.
    depth = max(map(len, patterns))
    sizes = np.array([pattern + (0,) * (depth - len(pattern)) for pattern in patterns])
    target = histogram / histogram.max()
    active = np.empty(0, np.int64)
    weights = np.empty(0)
    for _ in range(8 * len(histogram)):
        residual = target - weights @ _usage_matrix(sizes[active], len(target))
        gradient = residual[sizes].sum(axis=1)
        if gradient.max() < 1e-9:
            break
        active = np.append(active, gradient.argmax())
        weights = np.append(weights, 0)
        active, weights = _descend_active_set(sizes, target, active, weights)
    repeats[active] = weights * histogram.max()
    return repeats


def _descend_active_set(
    sizes: np.ndarray, target: np.ndarray, active: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the active set's unconstrained optimum, dropping patterns that reach zero."""
    while True:
        usage = _usage_matrix(sizes[active], len(target))
        optimum = np.linalg.solve(usage @ usage.T, usage @ target)
        infeasible = np.flatnonzero(optimum < 0)
        if not infeasible.size:
            return active, optimum
        step_sizes = weights[infeasible] / (weights[infeasible] - optimum[infeasible])
        weights = np.maximum(weights + step_sizes.min() * (optimum - weights), 0)
        drop_index = infeasible[step_sizes.argmin()]
        active = np.delete(active, drop_index)
        weights = np.delete(weights, drop_index)


def _usage_matrix(sizes: np.ndarray, num_sizes: int) -> np.ndarray:
    """Return the item counts with one row per pattern and one column per size."""
    usage = np.zeros((len(sizes), num_sizes))
    np.add.at(usage, (np.arange(len(sizes))[:, None], sizes), sizes > 0)
    return usage


def _round_repeats(
    patterns: list[Pattern], repeats: np.ndarray, remaining: np.ndarray
) -> Counter[Pattern]:
    """Floor the repeats, then round up fractions >= 0.5, largest first, while items remain."""
    plan: Counter[Pattern] = Counter()
    fractions, floors = np.modf(repeats)
    for index in np.flatnonzero(floors):
        plan[patterns[index]] += _consume_items(
            patterns[index], int(floors[index]), remaining
        )
    for index in sorted(
        np.flatnonzero(fractions >= 0.5), key=lambda index: -fractions[index]
    ):
        plan[patterns[index]] += _consume_items(patterns[index], 1, remaining)
    return plan


def _pack_first_fit_decreasing(remaining: np.ndarray) -> Counter[Pattern]:
    """Build each pattern greedily from the largest items that fit, repeating it while possible."""
    plan: Counter[Pattern] = Counter()
    while remaining.any():
        pattern = []
        free_space = len(remaining) - 1
        available = remaining.copy()
        while (fitting_sizes := np.flatnonzero(available[: free_space + 1])).size:
            pattern.append(int(fitting_sizes[-1]))
            available[pattern[-1]] -= 1
            free_space -= pattern[-1]
        plan[tuple(pattern)] += _consume_items(
            tuple(pattern), int(remaining.max()), remaining
        )
    return plan


def _consume_items(pattern: Pattern, max_repeats: int, remaining: np.ndarray) -> int:
    """Subtract up to ``max_repeats`` repeats from ``remaining`` in place and return how many."""
    size_counts = Counter(pattern)
    repeats = min(
        max_repeats,
        *(int(remaining[size]) // count for size, count in size_counts.items()),
    )
    for size, count in size_counts.items():
        remaining[size] -= repeats * count
    return repeats
