"""Vectorised tokenisation and byte-level utilities for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

from pluvion.llm.ragged import (
    sizes_to_offsets,
    hash_ngrams,
    parent_indices,
    concat_ranges,
    mix64,
)

# Regex character classes for ASCII word delimiters.
WHITESPACE = rb"[\x20\x09-\x0D]"
PUNCTUATION = rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LINE_BREAK = rb"\n"

MAX_VECTORISED_BYTES = 48
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@cache
def _build_char_class_table(characters: bytes) -> bytes:
    return bytes(bool(re.fullmatch(characters, bytes([code]))) for code in range(256))


def match_char_class(data: bytes, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    return np.frombuffer(data.translate(_build_char_class_table(characters)), bool)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of the buffer."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    ), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def remove_byte_spans(
    data: bytes, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte spans from the texts. Spans must be sorted and must not cross text boundaries."""
    retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    bytes_removed = sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        b"".join(data[start:end] for start, end in retained_spans),
        offsets - bytes_removed,
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, stored as offsets into a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts on ``separators``, optionally lowercasing ASCII letters."""
        data, text_bounds = to_utf8_buffer(texts)
        return cls.split_bytes(data.lower() if lower else data, text_bounds, separators)

    @classmethod
    def split_bytes(
        cls, data: bytes, text_bounds: np.ndarray, separators: bytes
    ) -> Words:
        """Split a buffer of concatenated texts into words."""
        is_word_byte = ~match_char_class(data, separators)
        is_edge = np.ones(len(data) + 1, bool)
        np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_edge[1:-1])
        is_edge[text_bounds] = True
        starts = np.flatnonzero(is_edge[:-1] & is_word_byte)
        ends = np.flatnonzero(is_edge[1:] & is_word_byte) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        blocks = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        active_idx = np.flatnonzero((sizes > 8) & (sizes <= MAX_VECTORISED_BYTES))
        for offset in range(8, MAX_VECTORISED_BYTES, 8):
            remaining = sizes[active_idx] - offset
            block = (
                blocks[self.starts[active_idx] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active_idx] = mix64(hashes[active_idx] ^ block)
            active_idx = active_idx[remaining > 8]
        oversized_idx = np.flatnonzero(sizes > MAX_VECTORISED_BYTES)
        spans = zip(
            self.starts[oversized_idx].tolist(), self.ends[oversized_idx].tolist()
        )
        hashes[oversized_idx] = np.array(
            [xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans], np.uint64
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return (
            to_binary_array(self.data, offsets)
            .take(2 * np.arange(len(self.starts)))
            .view(pa.string())
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a single text."""
        ngram_starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return ngram_starts, hash_ngrams(self.hashes, width)[ngram_starts]

    def cut_to(self, n_bytes: int) -> Words:
        """Split long words into chunks of about ``n_bytes``, aligned to UTF-8 character boundaries."""
        n_chunks = (self.ends - self.starts - 1) // n_bytes + 1
        if n_chunks.max(initial=1) == 1:
            return self
        word_idx = parent_indices(n_chunks)
        chunk_offsets = sizes_to_offsets(n_chunks)
        starts = self.starts[word_idx] + n_bytes * (
            np.arange(len(word_idx)) - chunk_offsets[word_idx]
        )
        is_continuation_byte = match_char_class(self.data, rb"[\x80-\xBF]")
        for _ in range(3):
            starts -= is_continuation_byte[starts]
        ends = np.minimum(np.append(starts[1:], len(self.data)), self.ends[word_idx])
        return Words(
            self.data, self.text_bounds, starts, ends, chunk_offsets[self.bounds]
        )
