"""Remove every occurrence of long duplicate byte strings using sharded suffix arrays.

The spans from ``pluvion.llm.stretches`` are partitioned by anchor, so all occurrences of a string are in the same
shard and the per-shard suffix arrays never need merging. Each array is built by induced sorting. A string is a
duplicate if and only if its suffix's longest common prefix (LCP) with an adjacent suffix covers the whole string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from pluvion.functions.sql import aggregate, with_columns
from pluvion.llm.corpus import (
    DOC_KEY,
    Columns,
    ScratchDir,
    checkpoint_for_join,
    map_groups,
    unwrap_rows,
    wrap_rows,
)
from pluvion.llm.induced_sorting import permuted_lcp, build_suffix_array
from pluvion.llm.ragged import concat_ranges
from pluvion.llm.stretches import (
    SPAN_SCHEMA,
    WindowConfig,
    compute_covered_spans,
    compute_group_limit,
    find_duplicate_windows,
    group_spans_by_text,
    split_spans,
    mask_to_window_ranges,
)
from pluvion.llm.words import remove_byte_spans, to_utf8_buffer

END, SEPARATOR, FIRST_BYTE = range(3)


def remove_repeated_bytes(
    docs: DataFrame, width: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte of the UTF-8 texts covered by a ``width``-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. Duplicates are
    detected on the original input. ``shard_bytes`` bounds memory per task and does not affect the result.

    Return every row with ``n_bytes`` (the original length), ``n_removed``, ``removed_spans`` (the maximal removed
    byte ranges) and ``kept_bytes``. ``text`` is replaced by the kept bytes, with U+FFFD where a character was split.
    A null text stays null and counts as zero bytes; see ``pluvion.llm.corpus`` for other edge cases.
    """
    config = WindowConfig(_to_byte_symbols, 1, width, anchor=min(width, 64))

    def find_retained(spans: DataFrame, scratch: ScratchDir) -> DataFrame:
        limit = compute_group_limit(spans, shard_bytes // (2 * width))
        groups = _split_skewed_anchors(spans, config, limit, scratch)
        return map_groups(
            groups,
            ["anchor"],
            lambda shard: _find_unique_windows(shard, width),
            SPAN_SCHEMA,
            shard_bytes,
        )

    @arrow_udf("struct<kept: binary, spans: array<struct<start: long, end: long>>>")
    def remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        text_indices, span_starts, span_ends = compute_covered_spans(
            starts, stops, offsets, width
        )
        kept_bytes = remove_byte_spans(
            data,
            offsets,
            offsets[text_indices] + span_starts,
            offsets[text_indices] + span_ends,
        )
        return pa.StructArray.from_arrays(
            [
                kept_bytes,
                group_spans_by_text(text_indices, span_starts, span_ends, len(texts)),
            ],
            ["kept", "spans"],
        )

    with_ranges = wrap_rows(docs).join(
        find_duplicate_windows(docs, config, find_retained), DOC_KEY, "left"
    )
    # Only send a text to the Python UDF if it has spans to remove.
    with_result = with_ranges.withColumn(
        "result", remove_spans(expr("nvl2(starts, text, NULL)"), "starts", "stops")
    )
    deduplicated = with_columns(
        with_result,
        n_bytes="CAST(nvl(octet_length(text), 0) AS BIGINT)",
        kept="nvl2(starts, result.kept, CAST(nvl(text, '') AS BINARY))",
    )
    return unwrap_rows(
        deduplicated,
        text="nvl2(text, make_valid_utf8(CAST(kept AS STRING)), NULL)",
        n_bytes="n_bytes",
        n_removed="n_bytes - octet_length(kept)",
        removed_spans="result.spans",
        kept_bytes="kept",
    )


def _split_skewed_anchors(
    spans: DataFrame, config: WindowConfig, limit: int, scratch: ScratchDir
) -> DataFrame:
    """Add the ``anchor`` hash column, splitting the spans of any anchor that has more than ``limit`` of them.

    The second pass produces single windows that are their own anchors, and keeps at most two copies of each.
    """
    df = with_columns(
        spans, anchor=f"xxhash64({config.symbols('lead', config.anchor)})"
    )
    unskewed_dfs = []
    for step in (math.isqrt(config.width - config.anchor + 1), 1):
        skewed_anchors = checkpoint_for_join(
            aggregate(df, ["anchor"], n="count(*)").filter(f"n > {limit}")
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(df.join(skewed_anchors, "anchor", "left_anti"))
        subspans = split_spans(
            df.join(skewed_anchors, "anchor", "left_semi"), config, step
        )
        df = scratch.store(
            with_columns(
                subspans,
                anchor=f"xxhash64({config.symbols('lead', config.width - step + 1)})",
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, df)


def _find_unique_windows(shard: pa.Table, width: int) -> Iterator[Columns]:
    content, offsets = _to_byte_symbols(shard["content"])
    text = np.insert(content.astype(np.int16) + FIRST_BYTE, offsets[1:], SEPARATOR)
    text[-1] = END
    suffix_array = build_suffix_array(text)
    is_duplicate = permuted_lcp(text, suffix_array) >= width
    is_duplicate[suffix_array[:-1].compress(is_duplicate.take(suffix_array[1:]))] = True
    starts = concat_ranges(
        offsets[:-1] + np.arange(len(shard)), shard["windows"].to_numpy()
    )
    yield mask_to_window_ranges(shard, ~is_duplicate[starts])


def _to_byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    return np.frombuffer(data, np.uint8), offsets
