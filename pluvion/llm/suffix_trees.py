"""Deduplicate passages using a word-level suffix tree partitioned by variable-length prefixes.

The tree indexes the suffixes that start at the anchors from ``pluvion.llm.stretches``; all occurrences of a
duplicate window contain the same anchor at the same offset. The full tree is never materialized. Each prefix is
extended until its suffixes fit in memory, and tasks build the subtrees under those prefixes. A deep internal node
is a right-maximal repeat, and grouping its leaves by left context gives the maximal repeats. The earliest
occurrence of each is retained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pluvion.functions.sql import aggregate, with_columns
from pluvion.llm.corpus import (
    DOC_KEY,
    Columns,
    ScratchDir,
    checkpoint_for_join,
    map_groups,
    iter_text_slices,
    unwrap_rows,
    wrap_rows,
)
from pluvion.llm.ragged import sizes_to_offsets
from pluvion.llm.stretches import (
    SPAN_KEY,
    SPAN_SCHEMA,
    WindowConfig,
    compute_covered_spans,
    compute_group_limit,
    find_duplicate_windows,
    group_spans_by_text,
    split_spans,
    mask_to_window_ranges,
)
from pluvion.llm.words import Words, remove_byte_spans, to_utf8_buffer

DEDUP_RESULT_TYPE = "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, subtree_leaves: int = 50_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``width`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash. An earlier occurrence is one in an earlier
    document or at a lower offset in the same document. Duplicates are detected on the original input.
    ``subtree_leaves`` bounds memory per task and does not affect the result.

    Return every row with its deduplicated ``text``, ``n_words`` (the original count), ``n_removed`` and
    ``removed_spans`` (the maximal removed ranges of word indices). Whitespace between the remaining words is
    preserved. A null text stays null and counts as zero words; see ``pluvion.llm.corpus`` for other edge cases.
    """
    config = WindowConfig(
        _to_word_hashes, 8, width, anchor=min(width, max(6, width // 4))
    )

    def find_retained(suffixes: DataFrame, scratch: ScratchDir) -> DataFrame:
        groups = partition_by_prefix(
            suffixes, config, compute_group_limit(suffixes, subtree_leaves)
        )
        return map_groups(
            groups,
            ["prefix"],
            lambda table: _find_first_occurrences(table, width),
            SPAN_SCHEMA,
        )

    @arrow_udf(DEDUP_RESULT_TYPE)
    def remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts)
        return pa.concat_arrays(
            [
                _remove_word_spans(texts[part], starts[part], stops[part], width)
                for part in slices
            ]
        )

    with_ranges = wrap_rows(docs).join(
        find_duplicate_windows(docs, config, find_retained), DOC_KEY, "left"
    )
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return unwrap_rows(
        with_ranges.withColumn(
            "result", remove_spans.asNondeterministic()("text", "starts", "stops")
        ),
        text="nvl2(text, result.text, NULL)",
        n_words="result.n_words",
        n_removed="result.n_removed",
        removed_spans="result.spans",
    )


def partition_by_prefix(
    suffixes: DataFrame, config: WindowConfig, limit: int
) -> DataFrame:
    """Add the partition key ``prefix``, the hash of a prefix shared by at most ``limit`` suffixes.

    Prefixes are extended one word at a time, up to the anchor length. If a prefix is still too frequent, its
    spans are split into one suffix per window, and the whole window is used as the prefix.
    """
    df = with_columns(suffixes, prefix="0L", is_open="true")
    for length in range(1, config.anchor + 1):
        df = with_columns(
            df,
            prefix=f"IF(is_open, xxhash64({config.symbols('lead', length)}), prefix)",
        )
        skewed_prefixes = checkpoint_for_join(
            aggregate(df.filter("is_open"), ["prefix"], n="count(*)").filter(
                f"n > {limit}"
            )
        )
        if skewed_prefixes.isEmpty():
            return df.drop("is_open")
        df = with_columns(
            df.join(skewed_prefixes, "prefix", "left"),
            is_open="is_open AND n IS NOT NULL",
        ).drop("n")
    single_windows = split_spans(df.filter("is_open"), config, 1)
    return (
        df.filter("NOT is_open")
        .unionByName(with_columns(single_windows, prefix="xxhash64(content)"))
        .drop("is_open")
    )


@dataclass(frozen=True)
class Subtrees:
    """Compacted tries, stored as sorted leaves and the longest common prefix length of each adjacent pair."""

    leaves: np.ndarray
    fork_depths: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray) -> Subtrees:
        """Build the tries from a symbol matrix with one path per row."""
        leaves = np.argsort(paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel())
        sorted_paths = paths[leaves]
        mismatches = sorted_paths[1:] != sorted_paths[:-1]
        return cls(
            leaves,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]),
        )

    def nodes_from(self, depth: int) -> np.ndarray:
        """Return the ID of each path's first node at ``depth`` or deeper. Paths through the same node share an ID."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = sizes_to_offsets(self.fork_depths < depth)
        return node_ids


def _find_first_occurrences(spans: pa.Table, width: int) -> Iterator[Columns]:
    spans = spans.sort_by([(name, "ascending") for name in SPAN_KEY])
    content, offsets = to_utf8_buffer(spans["content"])
    symbols, offsets = np.frombuffer(content, np.uint64), offsets // 8
    anchor_offsets = spans["lead"].to_numpy()
    sizes = spans["windows"].to_numpy()

    def gather_paths(relative_offsets: np.ndarray) -> np.ndarray:
        # Positions outside a span belong to none of its windows, so their values do not matter.
        return symbols.take(
            (offsets[:-1] + anchor_offsets)[:, None] + relative_offsets, mode="clip"
        )

    suffixes = Subtrees.build(gather_paths(np.arange(width)))
    left_contexts = Subtrees.build(
        gather_paths(-1 - np.arange(anchor_offsets.max() + 1))
    )
    window_offsets = sizes_to_offsets(sizes)
    is_first = np.zeros(sizes.sum(), bool)
    for extension in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (extension <= anchor_offsets) & (anchor_offsets - extension < sizes)
        )
        group_ids = suffixes.nodes_from(width - extension) * len(
            anchor_offsets
        ) + left_contexts.nodes_from(extension)
        first_rows = rows[np.unique(group_ids[rows], return_index=True)[1]]
        is_first[
            window_offsets[first_rows] + anchor_offsets[first_rows] - extension
        ] = True
    yield mask_to_window_ranges(spans, is_first)


def _to_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts)
    return words.hashes, words.bounds


def _remove_word_spans(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, width: int
) -> pa.Array:
    words = Words.split(texts)
    text_indices, span_starts, span_ends = compute_covered_spans(
        starts, stops, words.bounds, width
    )
    first_word = words.bounds[text_indices] + span_starts
    next_word = words.bounds[text_indices] + span_ends
    # Remove each span's trailing whitespace, or its leading whitespace if the span ends the text.
    at_end = span_ends == words.counts[text_indices]
    byte_starts = np.where(
        at_end & (span_starts > 0), words.ends[first_word - 1], words.starts[first_word]
    )
    byte_ends = np.where(
        at_end, words.ends[next_word - 1], words.starts.take(next_word, mode="clip")
    )
    columns = {
        "text": remove_byte_spans(
            words.data, words.text_bounds, byte_starts, byte_ends
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(
            text_indices, span_ends - span_starts, len(texts)
        ).astype(np.int64),
        "spans": group_spans_by_text(text_indices, span_starts, span_ends, len(texts)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
