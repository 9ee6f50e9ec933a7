"""Bin packing on a histogram of item sizes: the Martello-Toth reduction, then best fit decreasing.

Sizes are integers up to the capacity, so runtime and output size depend only on the capacity and not on the
number of items. A *pattern* lists the sizes in one bin in descending order; a packing maps patterns to bin counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

BinPattern = tuple[int, ...]


def pack_bins(counts: Mapping[int, int], capacity: int) -> Counter[BinPattern]:
    """Pack ``counts[size]`` items of each size and return the number of bins per pattern."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[Counter[BinPattern], dict[int, int]]:
    """Return bins of up to three items guaranteed to be in some optimal packing, and the remaining item counts.

    Bin A dominates bin B if B's items can be partitioned into subsets that each fit in place of a distinct item
    of A. If a bin dominates all others containing a given item, fixing it preserves optimality. Removing items
    only removes competing bins, so the same pattern is reused until its items run out. See Martello and Toth,
    "Lower bounds and reduction procedures for the bin packing problem" (1990).
    """
    if not all(1 <= size <= capacity for size in counts):
        raise ValueError(f"Sizes have to be between 1 and {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_bins: Counter[BinPattern] = Counter()
    n_patterns = None
    while n_patterns != len(fixed_bins):
        n_patterns = len(fixed_bins)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size] and (
                pattern := _find_dominant_bin(size, remaining, capacity)
            ):
                n_bins = min(
                    int(remaining[item_size]) // pattern.count(item_size)
                    for item_size in pattern
                )
                np.subtract.at(remaining, list(pattern), n_bins)
                fixed_bins[tuple(sorted(pattern, reverse=True))] += n_bins
    return fixed_bins, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Counter[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in. Identical bins are updated in bulk."""
    bins_by_residual: dict[int, Counter[BinPattern]] = defaultdict(Counter)
    bins_by_residual[capacity][()] = sum(counts.values())
    for size in sorted(counts, reverse=True):
        n_remaining = counts[size]
        while n_remaining:
            residual = min(
                residual
                for residual, bins in bins_by_residual.items()
                if residual >= size and bins
            )
            pattern, n_bins = bins_by_residual[residual].popitem()
            items_per_bin = min(residual // size, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            if n_filled < n_bins:
                bins_by_residual[residual][pattern] = n_bins - n_filled
            bins_by_residual[residual - items_per_bin * size][
                pattern + (size,) * items_per_bin
            ] += n_filled
            n_remaining -= n_filled * items_per_bin
    return Counter(
        {
            pattern: n_bins
            for bins in bins_by_residual.values()
            for pattern, n_bins in bins.items()
            if pattern
        }
    )


def _find_dominant_bin(
    size: int, remaining: np.ndarray, capacity: int
) -> BinPattern | None:
    residual = capacity - size
    candidate_counts = remaining[: residual + 1] - (np.arange(residual + 1) == size)
    candidates = np.repeat(np.arange(residual + 1), np.minimum(candidate_counts, 3))
    if not len(candidates):
        return (size,)
    largest = int(candidates[-1])
    if largest == residual or len(candidates) == 1 or candidates[:2].sum() > residual:
        return size, largest
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return None
    # At most two more items fit. Pair each candidate with the largest preceding one that still fits.
    seconds = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    firsts = candidates[seconds >= 0]
    seconds = candidates[seconds[seconds >= 0]]
    exceeds_largest = firsts + seconds > largest
    if not exceeds_largest.any():
        return size, largest
    if firsts[-1] == largest and seconds[-1] >= seconds[exceeds_largest].max():
        return size, largest, int(seconds[-1])
    return None
