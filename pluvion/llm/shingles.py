"""Word shingle sets and a prefix-filtering index for set similarity joins.

All sets are sorted in the same global order. Under any such order, two sufficiently similar sets share a shingle
in their short *prefixes*, and putting rare shingles first produces fewer candidate pairs. Counting every shingle
would shuffle several times the size of the corpus, so the order is split into *strata*: four hash buckets, followed
by one for the most common shingles. A document emits only the strata that overlap its prefix, usually just the
first, and shingles within a stratum are ordered by the number of documents that emitted them.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pluvion.functions.sql import aggregate, with_columns, window_clause, select_exprs
from pluvion.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Columns,
    get_passthrough_columns,
    map_texts,
)
from pluvion.llm.ragged import (
    HASH_MULTIPLIER,
    to_list_array,
    sizes_to_offsets,
    changes,
    find_sorted,
    parent_indices,
    concat_ranges,
    mix64,
    totals,
)
from pluvion.llm.words import Words

SET_KEY = "struct(doc_no, variant)"
SET_KEY_TYPE = "struct<doc_no: long, variant: long>"

HASH_STRATA = 4
MAX_COMMON_SHINGLES = 1 << 18
DOCS_PER_MENTION = 4


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle width in words and the minimum Jaccard similarity for two sets to match."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity has to be above 0 and at most 1"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set."""
        words = Words.split(texts, lower=True)
        counts = np.maximum(words.counts - self.width + 1, np.minimum(words.counts, 1))
        offsets = sizes_to_offsets(counts)
        short_docs = np.flatnonzero((words.counts < self.width) & (counts > 0))
        short_hashes = words.counts[short_docs].astype(np.uint64)
        for step in range(self.width - 1):
            word_idx = np.minimum(
                words.bounds[short_docs] + step, words.bounds[short_docs + 1] - 1
            )
            short_hashes = mix64(
                short_hashes * HASH_MULTIPLIER + words.hashes[word_idx]
            )
        shingles = np.insert(
            words.windows(self.width)[1],
            offsets[short_docs] - np.arange(len(short_docs)),
            short_hashes,
        ).view(np.int64)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_distinct = changes(shingles)
        is_distinct[offsets[:-1][counts > 0]] = True
        return shingles[is_distinct], totals(is_distinct, offsets)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match a set of the given size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def required_overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for two sets to match, given the sum of their sizes."""
        return -(
            -size_sum
            * self.threshold.numerator
            // (self.threshold.numerator + self.threshold.denominator)
        )

    def allowed_difference(self, size_sum: str) -> str:
        """Return a SQL expression for the maximum size of the symmetric difference of two matching sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            f"(({size_sum}) * {denominator - numerator}L DIV {denominator + numerator})"
        )

    def in_prefix(self, against_larger: bool = False) -> str:
        """Return a SQL predicate for whether ``position`` can hold the first shingle shared with a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        numerator, denominator = (
            (2 * numerator, numerator + denominator)
            if against_larger
            else (numerator, denominator)
        )
        return f"(size - position) * {denominator}L >= size * {numerator}L"


def summarize_sets(texts: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return each row's set ``size``, ``fingerprint`` and ``mentions``, a sample of its shingles common in the batch."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = config.sets(batch["text"])
        offsets = sizes_to_offsets(sizes)
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        step = DOCS_PER_MENTION
        last_in_block = sorted_shingles[step - 1 :: step]
        sampled_idx = np.sort(
            order[step - 1 :: step][
                last_in_block == sorted_shingles[::step][: len(last_in_block)]
            ]
        )
        return {
            **get_passthrough_columns(batch),
            "size": sizes,
            "fingerprint": totals(shingles, offsets),
            "mentions": to_list_array(
                shingles[sampled_idx], np.searchsorted(sampled_idx, offsets)
            ),
        }

    return map_texts(
        texts,
        summarize_batch,
        f"doc_id long, {DOC_KEY_SCHEMA}, size int, fingerprint long, mentions array<long>",
    )


def build_shingle_sets(texts: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return each document's ``shingles``, with its key in the ``set`` column."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = config.sets(batch["text"])
        return {
            **get_passthrough_columns(batch),
            "shingles": to_list_array(shingles, sizes_to_offsets(sizes)),
        }

    return select_exprs(
        map_texts(texts, shingle_batch, f"{DOC_KEY_SCHEMA}, shingles array<long>"),
        "shingles",
        set=SET_KEY,
    )


def build_prefix_index(
    texts: DataFrame,
    summaries: DataFrame,
    sets_to_index: DataFrame,
    config: ShingleConfig,
) -> DataFrame:
    """Index the prefix shingles of ``sets_to_index``, dropping those that are in no other document's prefix strata.

    Each entry has the ``shingle``, the ``set`` key, the set's ``size``, the shingle's zero-based ``position`` in the
    set, and the shingle of the set's ``previous`` entry.
    """
    sample_counts = aggregate(
        select_exprs(summaries, shingle="explode(mentions)"), ["shingle"], n="count(*)"
    )
    most_common = (
        sample_counts.filter("n > 1")
        .orderBy(desc("n"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    common_shingles = most_common["shingle"].to_numpy()[::-1]
    ranks_bc = texts.sparkSession.sparkContext.broadcast(
        (np.sort(common_shingles), np.argsort(common_shingles))
    )
    schema = f"shingle long, {DOC_KEY_SCHEMA}, stratum_end int, is_common boolean"
    emitted = map_texts(
        texts,
        lambda batch: _extract_prefix_strata(batch, config, *ranks_bc.value),
        schema,
    )
    # Common shingles already have known positions and need no count, so salt their partition key to avoid skew.
    with_counts = with_columns(
        emitted,
        holders=f"count(*) {window_clause(['shingle', 'IF(is_common, variant, 0)'])}",
    )
    shared = (
        with_counts.filter("holders > 1 OR is_common")
        .repartition(*DOC_KEY)
        .distinct()
        .join(sets_to_index, DOC_KEY)
    )
    reverse_rank = f"row_number() {window_clause([*DOC_KEY, 'stratum_end'], ['holders DESC', 'shingle DESC'])}"
    prefixes = with_columns(shared, position=f"stratum_end - {reverse_rank}").filter(
        config.in_prefix()
    )
    previous_expr = f"lag(shingle, 1, variant) {window_clause(DOC_KEY, ['position'])}"
    return select_exprs(
        prefixes, "shingle", "size", "position", set=SET_KEY, previous=previous_expr
    )


def _extract_prefix_strata(
    batch: pa.RecordBatch,
    config: ShingleConfig,
    common_shingles: np.ndarray,
    ranks: np.ndarray,
) -> Columns:
    shingles, sizes = config.sets(batch["text"])
    doc_idx = parent_indices(sizes)
    prefix_lengths = sizes - config.smallest_partner(sizes) + 1
    lookup_idx = find_sorted(common_shingles, shingles)
    is_common = lookup_idx >= 0
    stratum_ids = doc_idx * (HASH_STRATA + 1) + np.where(
        is_common, HASH_STRATA, shingles >> 32 & HASH_STRATA - 1
    )
    stratum_sizes = np.bincount(stratum_ids, minlength=len(sizes) * (HASH_STRATA + 1))
    ends = stratum_sizes.reshape(len(sizes), -1).cumsum(axis=1).ravel()[stratum_ids]
    starts = ends - stratum_sizes[stratum_ids]
    common_idx = np.flatnonzero(is_common)
    common_idx = common_idx[
        np.lexsort((ranks[lookup_idx[common_idx]], doc_idx[common_idx]))
    ]
    n_common = stratum_sizes[HASH_STRATA :: HASH_STRATA + 1]
    starts[common_idx] = concat_ranges(sizes - n_common, n_common)
    ends[common_idx] = starts[common_idx] + 1
    emit_idx = np.flatnonzero(starts < prefix_lengths[doc_idx])
    keys = {name: batch[name].take(doc_idx[emit_idx]) for name in DOC_KEY}
    return {
        **keys,
        "shingle": shingles[emit_idx],
        "stratum_end": ends[emit_idx],
        "is_common": is_common[emit_idx],
    }
