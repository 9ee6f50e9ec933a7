"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

A text is an integer array terminated by a unique 0 sentinel. The induction scans are inherently sequential;
to vectorise them with NumPy, each step processes a block of entries that are already in place.
"""

from __future__ import annotations

import numpy as np

from pluvion.llm.ragged import sizes_to_offsets
from pluvion.llm.words import sliding_uint64

EMPTY_SLOT = -1
SHORTEST_STEP, LONGEST_STEP = 1 << 10, 1 << 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = classify_suffixes(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    buckets = Buckets(text, is_s_type)
    ranks = _rank_lms_substrings(
        text,
        lms_positions,
        buckets.induce(lms_positions[_stable_argsort(text[lms_positions])]),
    )
    if ranks.max() + 1 < len(ranks):
        lms_order = build_suffix_array(ranks)
    else:
        lms_order = np.empty_like(ranks)
        lms_order[ranks] = np.arange(len(ranks))
    return buckets.induce(lms_positions[lms_order])


def classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask that is true for S-type suffixes (smaller than the next suffix) and false for L-type (larger)."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=len(text)) > 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


class Buckets:
    """Suffix array ranges grouped by first symbol. Within each bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        self.bounds = sizes_to_offsets(sizes)[::2]
        self.holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol preceding each suffix if that position is L-type (respectively S-type), otherwise 0.
        self.before_larger = np.roll(text * ~is_s_type, 1)
        self.before_smaller = np.roll(text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the leftmost S-type (LMS) suffixes."""
        symbols = self.text[lms_positions]
        size = len(self.text)
        order = np.where(self.holds_smaller, np.int32(0), np.int32(EMPTY_SLOT))
        offsets = self.bounds[1:] - np.cumsum(
            np.bincount(symbols, minlength=len(self.bounds) - 1)
        )
        order[offsets[symbols] + np.arange(len(lms_positions))] = lms_positions
        _induce_sort(order, self.before_larger, self.bounds[:-1].copy())
        reversed_order = np.where(self.holds_smaller, np.int32(EMPTY_SLOT), order)[
            ::-1
        ].copy()
        reversed_order[-1] = size - 1
        _induce_sort(reversed_order, self.before_smaller, size - self.bounds[1:])
        return reversed_order[::-1].copy()


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the preceding suffix in the suffix array.

    Only irreducible values, where the two suffixes are preceded by different symbols, need a direct comparison.
    Every other value is one less than the value at the previous position.
    """
    prev_suffixes = np.empty_like(suffix_array)
    prev_suffixes[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols.take(prev_suffixes))
    match_ends = np.arange(len(text), dtype=np.int32)
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, prev_suffixes[irreducible].astype(np.int64)
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)


def _induce_sort(
    order: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``order`` and write each entry's predecessor, if it has the type being induced, to the head of its bucket."""
    index_range = np.arange(LONGEST_STEP)
    cursor = 0
    step = SHORTEST_STEP
    while cursor < len(order):
        entries = order[cursor : cursor + step]
        min_index = entries.argmin()
        if entries[min_index] == EMPTY_SLOT:
            entries = entries[:min_index]
        cursor += len(entries)
        step = min(4 * len(entries) + SHORTEST_STEP, LONGEST_STEP)
        symbols = prev_symbols.take(entries)
        selected = (symbols > 0).nonzero()[0]
        selected = selected.take(_stable_argsort(symbols.take(selected)))
        symbols = symbols.take(selected).astype(np.int64)
        indices = index_range[: len(selected)]
        run_starts = indices.copy()
        run_starts[1:] *= symbols[1:] != symbols[:-1]
        slots = bucket_heads.take(symbols) + indices - np.maximum.accumulate(run_starts)
        order[slots] = entries.take(selected) - 1
        bucket_heads[symbols] = slots + 1


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed & 0xFFFFFFFF


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions, given a suffix order that sorts them."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(order)
    lms_indices = lms_indices.compress(lms_indices >= 0)
    starts = lms_positions.take(lms_indices)
    sizes = np.diff(lms_positions, append=np.int32(len(text) - 1)).take(lms_indices) + 1
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    is_new = np.ones(len(starts) - 1, bool)
    is_new[same_size] = (
        _common_prefix_lengths(
            text, starts[same_size], starts[same_size + 1], sizes[same_size]
        )
        < sizes[same_size]
    )
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_indices] = sizes_to_offsets(is_new)
    return ranks


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    stop_lengths: np.ndarray | None = None,
) -> np.ndarray:
    """Return LCP lengths of distinct suffix pairs, comparing eight bytes at a time until a mismatch or at least ``stop_lengths``."""
    windows = sliding_uint64(text.tobytes())[:: text.itemsize]
    stride = 8 // text.itemsize
    lengths = np.empty(len(left), np.int32)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        diff_bits = windows[offset:][left] ^ windows[offset:][right]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active] = (equal_bits // (8 * text.itemsize)).astype(np.int32) + offset
        offset += stride
        still_matching = np.flatnonzero(diff_bits == 0)
        if stop_lengths is not None:
            still_matching = still_matching[
                stop_lengths[active[still_matching]] > offset
            ]
        active = active[still_matching]
        left = left[still_matching]
        right = right[still_matching]
    return lengths
