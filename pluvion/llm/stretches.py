"""Find and group candidate duplicate spans of a corpus for comparison with suffix arrays or suffix trees.

A *window* is ``width`` consecutive symbols of one document. Its *anchor* is its minimizer, the n-gram of
``anchor`` symbols with the lowest hash, so equal windows have the same anchor at the same offset. Consecutive
windows that share an anchor form a *span*. Every window belongs to exactly one span, and its duplicates can
only occur in spans with an equal anchor.

The first shuffle therefore carries hashes instead of text. Content is shuffled only for spans whose anchor occurs
more than once, and only for the two earliest copies (the *exemplars*) of identical spans. These confirm the
duplicate, and later copies get the same result as the second, so any number of copies costs the suffix
structures no more than a pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns, window_clause, select_exprs
from pluvion.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Columns,
    ScratchDir,
    checkpoint_for_join,
    with_doc_key,
    map_texts,
)
from pluvion.llm.ragged import (
    sizes_to_offsets,
    changes,
    from_list_array,
    hash_ngrams,
    merge_spans,
    cumcount,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    sliding_minimum,
)
from pluvion.llm.words import LOW_BYTE_MASKS, to_binary_array, sliding_uint64
from pluvion.operators.ordering import limit_per_group
from pluvion.session import get_task_count

SPAN_KEY = [*DOC_KEY, "start"]
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int"

MAX_EXEMPLARS = 2
MIN_GROUP_LIMIT = 256
BLOCK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)

# A span's duplicate status as determined within its own batch, before the shuffle.
UNDECIDED, SHARED, SURPLUS = range(3)


@dataclass(frozen=True)
class WindowConfig:
    """A reader that converts texts to symbols of ``symbol_bytes`` bytes each, plus the window and anchor lengths."""

    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    symbol_bytes: int
    width: int
    anchor: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.width < POSITION_MASK - BLOCK_SIZE:
            raise ValueError(
                "A window needs at least one symbol, and its anchor has to fit in it"
            )

    def symbols(self, start: str, length: str | int) -> str:
        """Return a SQL expression for ``length`` symbols of a span's content, from the zero-based offset ``start``."""
        return f"substring(content, ({start}) * {self.symbol_bytes} + 1, ({length}) * {self.symbol_bytes})"


def find_duplicate_windows(
    docs: DataFrame,
    config: WindowConfig,
    find_retained: Callable[[DataFrame, ScratchDir], DataFrame],
) -> DataFrame:
    """Return the window ranges ``[starts[i], stops[i])`` to remove, for each document that has any.

    ``find_retained`` receives the candidate spans with their location, anchor offset ``lead`` and ``content``.
    It returns the window ranges to retain, as rows of ``SPAN_SCHEMA``.
    """
    texts = with_doc_key(docs).select(*DOC_KEY, "text")
    with ScratchDir(docs.sparkSession) as scratch:
        candidates = scratch.store(_find_candidate_spans(texts, config))
        exemplars = select_exprs(
            candidates,
            *DOC_KEY,
            stretches="filter(stretches, stretch -> stretch.exemplar)",
        )
        spans = map_texts(
            texts.dropDuplicates(DOC_KEY).join(exemplars.hint("merge"), DOC_KEY),
            lambda batch: _extract_span_contents(batch, config),
            f"{SPAN_SCHEMA}, lead int, content binary",
            budget=1 << 20,
        )
        retained_ranges = aggregate(
            find_retained(scratch.store(spans), scratch),
            DOC_KEY,
            cleared_starts="collect_list(start)",
            cleared_stops="collect_list(start + windows)",
        )
        return checkpoint_for_join(
            _subtract_cleared_ranges(candidates.join(retained_ranges, DOC_KEY, "left"))
        )


def compute_group_limit(spans: DataFrame, memory_limit: int) -> int:
    """Return the maximum number of spans per group, capped by memory and by a fraction of the rows per task."""
    target_size = spans.count() // (2 * get_task_count(spans.sparkSession))
    return max(MAX_EXEMPLARS, min(memory_limit, max(target_size, MIN_GROUP_LIMIT)))


def split_spans(spans: DataFrame, config: WindowConfig, step: int) -> DataFrame:
    """Split spans into subspans of at most ``step`` windows, with anchors of ``width - step + 1`` symbols.

    This breaks up a skewed anchor that occurs in too many different contexts. Split points are at fixed offsets
    from the original anchor, so equal windows still get equal anchors at equal offsets.
    """
    with_bands = with_columns(
        spans,
        band=f"explode(sequence((lead - windows + 1) DIV {step}, lead DIV {step}))",
    )
    with_anchors = with_columns(with_bands, core=f"CAST(lead - band * {step} AS INT)")
    with_bounds = with_columns(
        with_anchors,
        first=f"greatest(core - {step - 1}, 0)",
        last="least(core, windows - 1)",
    )
    subspans = with_columns(
        with_bounds,
        start="start + first",
        windows="last - first + 1",
        lead="core - first",
        content=config.symbols("first", f"last - first + {config.width}"),
    )
    return limit_per_group(
        subspans.select(*spans.columns), ["content"], SPAN_KEY, MAX_EXEMPLARS
    )


def mask_to_window_ranges(spans: pa.Table, mask: np.ndarray) -> Columns:
    """Convert a boolean mask over the spans' windows to ``SPAN_SCHEMA`` rows, one per run of selected windows."""
    sizes = spans["windows"].to_numpy()
    span_indices = parent_indices(sizes)
    run_starts, run_lengths = find_runs(span_indices, mask)
    run_starts, run_lengths = (
        run_starts[mask[run_starts]],
        run_lengths[mask[run_starts]],
    )
    rows = span_indices[run_starts]
    starts = (
        spans["start"].to_numpy()[rows] + run_starts - sizes_to_offsets(sizes)[rows]
    )
    return {
        **{name: spans[name].take(rows) for name in DOC_KEY},
        "start": starts,
        "windows": run_lengths,
    }


def compute_covered_spans(
    starts: pa.Array, stops: pa.Array, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal run of symbols covered by the window ranges."""
    (span_starts, counts), (span_ends, _) = from_list_array(starts), from_list_array(
        stops
    )
    # Leave a one-position gap between texts so that spans of adjacent texts are never merged.
    padded_offsets = offsets[:-1] + np.arange(len(counts))
    shift = np.repeat(padded_offsets, counts)
    span_starts, span_ends = merge_spans(
        span_starts + shift, span_ends + shift + width - 1
    )
    text_indices = np.searchsorted(padded_offsets, span_starts, "right") - 1
    return (
        text_indices,
        span_starts - padded_offsets[text_indices],
        span_ends - padded_offsets[text_indices],
    )


def group_spans_by_text(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """Group spans into one list of ``(start, end)`` per text. The input must be sorted by text index."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), spans
    )


def _find_candidate_spans(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Collect each document's spans whose anchor occurs more than once in the corpus."""
    schema = f"route long, fingerprint long, {SPAN_SCHEMA}, lead int, known byte"
    anchors = map_texts(texts, lambda batch: _extract_anchors(batch, config), schema)
    candidates = with_columns(anchors, n=f"count(*) {window_clause(['route'])}").filter(
        f"n > 1 OR known != {UNDECIDED}"
    )
    rank_expr = f"dense_rank() {window_clause(['route', 'fingerprint'], SPAN_KEY)}"
    flagged = select_exprs(
        candidates,
        *SPAN_KEY,
        "windows",
        "lead",
        exemplar=f"known != {SURPLUS} AND {rank_expr} <= {MAX_EXEMPLARS}",
    )
    deduplicated = aggregate(
        flagged.repartition(*DOC_KEY),
        [*SPAN_KEY, "windows", "lead"],
        exemplar="max(exemplar)",
    )
    return aggregate(
        deduplicated,
        DOC_KEY,
        stretches="collect_list(struct(start, windows, lead, exemplar))",
    )


def _extract_anchors(batch: pa.RecordBatch, config: WindowConfig) -> Columns:
    """Return a batch's spans with their shuffle key, ``route``. A batch emits at most two rows per key."""
    doc_no, variant = (batch[name].to_numpy() for name in DOC_KEY)
    order = np.lexsort((variant, doc_no))
    order = order[changes(doc_no[order], variant[order])]
    spans = _split_by_minimizer(
        *config.read(batch["text"].take(order)), config.width, config.anchor
    )
    rows = order[spans["text"]]
    fingerprints = spans["fingerprint"]
    status = np.full(len(rows), SURPLUS, np.int8)
    exemplars = np.flatnonzero(cumcount(fingerprints) < MAX_EXEMPLARS)
    status[exemplars] = np.where(
        cumcount(spans["anchor"][exemplars]) < MAX_EXEMPLARS, UNDECIDED, SHARED
    )
    shuffle_keys = np.choose(
        status, [spans["anchor"], fingerprints, variant[rows] + spans["start"]]
    )
    return {
        **spans,
        "route": shuffle_keys,
        "doc_no": doc_no[rows],
        "variant": variant[rows],
        "known": status,
    }


def _split_by_minimizer(
    symbols: np.ndarray, offsets: np.ndarray, width: int, anchor_length: int
) -> dict[str, np.ndarray]:
    n_windows = max(len(symbols) - width + 1, 0)
    ngram_hashes = np.empty(len(symbols), np.uint64)
    anchor_positions = np.empty(n_windows, np.int32)
    for block_start in range(0, n_windows, BLOCK_SIZE):
        block_hashes = _hash_symbol_ngrams(
            symbols[block_start : block_start + BLOCK_SIZE + width - 1], anchor_length
        )
        ngram_hashes[block_start : block_start + len(block_hashes)] = block_hashes
        packed = block_hashes & ~POSITION_MASK | np.arange(
            len(block_hashes), dtype=np.uint64
        )
        anchor_positions[block_start : block_start + BLOCK_SIZE] = block_start + (
            sliding_minimum(packed, width - anchor_length + 1) & POSITION_MASK
        )
    has_windows = np.diff(offsets) >= width
    is_boundary = np.append(changes(anchor_positions), True)
    is_boundary[offsets[:-1][has_windows]] = is_boundary[
        offsets[1:][has_windows] - width + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + width <= offsets[text_indices + 1]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    sizes = np.diff(boundaries)[in_bounds]
    fingerprints = sizes.astype(np.uint64)
    last_ngram = starts + sizes - 1 + width - anchor_length
    for shift in range(0, 2 * width - anchor_length, anchor_length):
        fingerprints = mix64(
            fingerprints + ngram_hashes[np.minimum(starts + shift, last_ngram)]
        )
    return {
        "text": text_indices,
        "start": starts - offsets[text_indices],
        "windows": sizes,
        "lead": anchor_positions[starts] - starts,
        "anchor": ngram_hashes[anchor_positions[starts]].view(np.int64),
        "fingerprint": fingerprints.view(np.int64),
    }


def _hash_symbol_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    if symbols.itemsize > 1:
        return hash_ngrams(symbols, length)
    chunk_bytes = min(length, 8)
    chunks = (
        sliding_uint64(symbols.tobytes())[: len(symbols) - chunk_bytes + 1]
        & LOW_BYTE_MASKS[chunk_bytes]
    )
    return hash_ngrams(mix64(chunks), length, chunk_bytes)


def _extract_span_contents(batch: pa.RecordBatch, config: WindowConfig) -> Columns:
    symbols, offsets = config.read(batch["text"])
    text_indices = parent_indices(batch["stretches"].value_lengths().to_numpy())
    spans = batch["stretches"].flatten()
    span_columns = {
        name: spans.field(name).to_numpy() for name in ("start", "windows", "lead")
    }
    sizes = span_columns["windows"] + config.width - 1
    content = symbols[
        concat_ranges(offsets[text_indices] + span_columns["start"], sizes)
    ]
    keys = {name: batch[name].take(text_indices) for name in DOC_KEY}
    return {
        **keys,
        **span_columns,
        "content": to_binary_array(
            content, sizes_to_offsets(sizes) * config.symbol_bytes
        ),
    }


def _subtract_cleared_ranges(df: DataFrame) -> DataFrame:
    """Subtract the retained (``cleared_*``) ranges from the candidate ranges.

    Retained ranges lie within candidate ranges, so pairing the sorted endpoints of both gives the difference.
    """
    candidate_stops = "transform(stretches, stretch -> stretch.start + stretch.windows)"
    endpoints = select_exprs(
        df,
        *DOC_KEY,
        opens="sort_array(concat(stretches.start, nvl(cleared_stops, array())))",
        closes=f"sort_array(concat({candidate_stops}, nvl(cleared_starts, array())))",
    )
    remaining = select_exprs(
        endpoints,
        *DOC_KEY,
        left="explode(array(filter(arrays_zip(opens, closes), r -> r.opens < r.closes)))",
    )
    return select_exprs(
        remaining.filter("size(left) > 0"),
        *DOC_KEY,
        starts="array_except(left.opens, left.closes)",
        stops="array_except(left.closes, left.opens)",
    )
