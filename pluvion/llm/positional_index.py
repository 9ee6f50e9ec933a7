"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each task turns its texts into *segments* of a few megabytes with one posting
list per term, so indexing needs no shuffle and frequent terms cause no data skew. A search reads only the posting
lists of the query terms and intersects them within each segment, starting with the rarest term.

Text is tokenized on ASCII punctuation, control characters and whitespace. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pluvion.functions.sql import with_columns, select_exprs
from pluvion.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Columns,
    freeing_shuffles,
    with_doc_key,
    map_groups,
    map_texts,
    materialize_parquet,
)
from pluvion.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    merge_spans,
    parent_indices,
    iter_batch_slices,
    concat_ranges,
)
from pluvion.llm.words import PUNCTUATION, Words
from pluvion.session import materialize

# A segment has one row per term, plus one row with a null term that lists its documents.
SEGMENT_SCHEMA = (
    "segment long, term string, gaps array<int>, "
    "documents array<struct<doc_id: long, doc_no: long, variant: long, n_words: long>>"
)
MATCH_SCHEMA = f"doc_id long, {DOC_KEY_SCHEMA}, query_id string, start long, end long"

SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 2 << 20
CANDIDATES_PER_BATCH = 1 << 20
NO_TERM = -1


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored as Parquet. See ``pluvion.llm.corpus`` for how edge-case rows are handled."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every word of every row and write the index to a new Parquet table."""
        return cls(
            materialize_parquet(
                map_texts(
                    with_doc_key(docs), _build_segment, SEGMENT_SCHEMA, segment_bytes
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, document key and ``n_words`` of every indexed row."""
        return self.segments.filter("term IS NULL").selectExpr("inline(documents)")

    def search(
        self,
        queries: DataFrame,
        width: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find phrase matches for ``queries``, which has the columns ``query_id`` and ``text``.

        A query's phrases are its n-grams of ``width`` words, or the whole query if it is shorter or no width is given.
        A phrase matches when its words appear in order in one document with at most ``slop`` other words among
        them. A query without words matches nothing. Overlapping or adjacent matches of the same query row in a
        document are merged, and the result has one row per merged span of word positions, ``[start, end)``.

        Queries are processed in blocks of about ``block_bytes`` to limit the broadcast size.
        """
        if slop < 0 or (width is not None and width < 1):
            raise ValueError("A phrase needs a word, and the slop cannot be negative")
        queries = select_exprs(
            queries, query_id="CAST(query_id AS STRING)", text="CAST(text AS STRING)"
        ).distinct()
        n_bytes = (
            queries.selectExpr(
                "sum(16 + octet_length(concat_ws('', query_id, text)))"
            ).first()[0]
            or 1
        )
        n_blocks = math.ceil(n_bytes / block_bytes)
        blocks = (
            queries.filter(f"pmod(xxhash64(query_id, text), {n_blocks}) = {block}")
            for block in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            (self._search_block(block.toArrow(), width, slop) for block in blocks),
        )

    def _search_block(
        self, queries: pa.Table, width: int | None, slop: int
    ) -> DataFrame:
        spark = self.segments.sparkSession
        terms, phrases = _Phrases.of(queries, width)
        vocabulary = pa.table({"term": terms, "term_no": np.arange(len(terms))})
        joined = self.segments.join(
            broadcast(spark.createDataFrame(vocabulary)), "term", "left"
        )
        postings = with_columns(
            joined.filter("term IS NULL OR term_no IS NOT NULL"),
            term_no=f"nvl(term_no, {NO_TERM})",
        )
        phrases_bc = spark.sparkContext.broadcast(phrases)

        def search_segment(segment: pa.Table) -> Iterator[Columns]:
            return _Segment(segment, len(phrases_bc.value.words)).matches(
                phrases_bc.value, slop
            )

        with freeing_shuffles(spark):
            return materialize(
                map_groups(
                    postings.drop("term"),
                    ["segment"],
                    search_segment,
                    MATCH_SCHEMA,
                    budget=0,
                ).distinct()
            )


def _build_segment(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"], PUNCTUATION, lower=True)
    terms = words.strings().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    positions = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    ).astype(np.int32)
    offsets = sizes_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    key_columns = ["doc_id", *DOC_KEY]
    documents = pa.StructArray.from_arrays(
        [*(batch[name] for name in key_columns), words.counts],
        [*key_columns, "n_words"],
    )
    return {
        "segment": np.full(len(offsets), uuid.uuid4().int & (1 << 62) - 1),
        "term": pa.concat_arrays([pa.nulls(1, pa.string()), terms.dictionary]),
        "gaps": to_list_array(gaps, np.append(0, offsets)),
        "documents": to_list_array(
            documents, np.append(0, np.full(len(offsets), len(documents)))
        ),
    }


@dataclass(frozen=True)
class _Phrases:
    """Query phrases: phrase ``i`` is from query row ``rows[i]``, with ``lengths[i]`` term IDs at ``words[starts[i]]``."""

    query_ids: pa.Array
    words: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, width: int | None) -> tuple[pa.Array, _Phrases]:
        words = Words.split(queries["text"], PUNCTUATION, lower=True)
        terms = words.strings().dictionary_encode()
        lengths = np.minimum(words.counts, width) if width else words.counts
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        rows = parent_indices(phrase_counts)
        term_ids = terms.indices.to_numpy().astype(np.int64)
        query_ids = queries["query_id"].combine_chunks()
        return terms.dictionary, cls(
            query_ids,
            term_ids,
            rows,
            concat_ranges(words.bounds[:-1], phrase_counts),
            lengths[rows],
        )


class _Segment:
    """One segment's posting lists for the query terms, as a sorted array of packed (term ID, position) pairs."""

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by("term_no")
        self.documents = pc.list_flatten(rows["documents"]).combine_chunks()
        self.bounds = sizes_to_offsets(self.documents.field("n_words").to_numpy())
        gaps, sizes = from_list_array(rows["gaps"][1:])
        term_ids = rows["term_no"].to_numpy()[1:]
        prefix_sums = sizes_to_offsets(gaps)
        postings = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)
        self.frequencies = np.zeros(n_terms, np.int64)
        self.frequencies[term_ids] = sizes
        self.list_starts = sizes_to_offsets(self.frequencies)

    def matches(self, phrases: _Phrases, slop: int) -> Iterator[Columns]:
        """Yield the merged spans of matching words for each document and query."""
        starts = np.empty(0, np.int64)
        ends = np.empty(0, np.int64)
        for phrase_idx, start, end in self._occurrences(phrases, slop):
            doc_idx = np.searchsorted(self.bounds, start, "right") - 1
            in_doc = end <= self.bounds[doc_idx + 1]
            # Offset the spans so that those from different queries or documents never merge.
            shift = (phrases.rows[phrase_idx[in_doc]] << 32) + doc_idx[in_doc]
            starts, ends = merge_spans(
                np.append(starts, start[in_doc] + shift),
                np.append(ends, end[in_doc] + shift),
            )
        query_idx = starts >> 32
        doc_offsets = self.bounds + np.arange(len(self.bounds))
        doc_idx = np.searchsorted(doc_offsets, starts - (query_idx << 32), "right") - 1
        shift = (query_idx << 32) + doc_offsets[doc_idx]
        keys = {
            name: self.documents.field(name).take(doc_idx)
            for name in ("doc_id", *DOC_KEY)
        }
        yield {
            **keys,
            "query_id": phrases.query_ids.take(query_idx),
            "start": starts - shift,
            "end": ends - shift,
        }

    def _occurrences(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        frequencies = self.frequencies[phrases.words]
        missing_cumsum = sizes_to_offsets(frequencies == 0)
        candidates = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        starts = phrases.starts[candidates]
        lengths = phrases.lengths[candidates]
        indices = concat_ranges(starts, lengths)
        by_frequency = indices[
            np.lexsort((frequencies[indices], parent_indices(lengths)))
        ]
        rarest_idx = sizes_to_offsets(lengths)[:-1]
        counts = frequencies[by_frequency[rarest_idx]]
        for batch in iter_batch_slices(counts * (slop + 1), CANDIDATES_PER_BATCH):
            # A match can only start at a position of the rarest term minus its offset in the phrase, allowing for slop.
            phrase_idx = batch.start + parent_indices(counts[batch])
            word_idx = by_frequency[rarest_idx[batch]]
            positions = (
                self.postings[
                    concat_ranges(
                        self.list_starts[phrases.words[word_idx]], counts[batch]
                    )
                ]
                & 0xFFFFFFFF
            )
            match_start = (
                positions - np.repeat(word_idx - starts[batch], counts[batch])
            )[:, None] - np.arange(slop + 1)
            phrase_idx = np.repeat(phrase_idx, slop + 1)[match_start.ravel() >= 0]
            match_start = match_start[match_start >= 0]
            for rank in range(1, lengths[batch].max()):
                if not len(phrase_idx):
                    break
                word_idx = by_frequency[
                    rarest_idx[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
                ]
                expected = match_start + word_idx - starts[phrase_idx]
                in_window = (
                    self._next(phrases.words[word_idx], expected) <= expected + slop
                )
                phrase_idx = phrase_idx[in_window]
                match_start = match_start[in_window]
            match_end = match_start + lengths[phrase_idx]
            if slop:
                first_term_matches = (
                    self._next(phrases.words[starts[phrase_idx]], match_start)
                    == match_start
                )
                phrase_idx = phrase_idx[first_term_matches]
                match_start = match_start[first_term_matches]
                match_end = self._earliest_ends(
                    phrases.words, starts[phrase_idx], lengths[phrase_idx], match_start
                )
            within_slop = match_end - match_start <= lengths[phrase_idx] + slop
            yield candidates[phrase_idx[within_slop]], match_start[
                within_slop
            ], match_end[within_slop]

    def _earliest_ends(
        self,
        term_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return each phrase's earliest end position by greedily matching each term to its next occurrence."""
        ends = positions.copy()
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > offset)
            ends[active] = (
                self._next(term_ids[starts[active] + offset], ends[active]) + 1
            )
        return ends

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a sentinel beyond the segment."""
        next_postings = self.postings[
            np.searchsorted(self.postings, (term_ids << 32) + positions)
        ]
        return np.minimum(next_postings - (term_ids << 32), 1 << 31)
