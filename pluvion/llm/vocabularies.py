"""Tokenize text with public vocabularies, caching each word's token IDs within a task.

The vocabulary files must be available at the same path on every executor.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from pluvion.llm.corpus import iter_text_slices
from pluvion.llm.ragged import sizes_to_offsets, concat_ranges
from pluvion.llm.words import match_char_class, to_binary_array, to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 2 << 20
ENCODE_BATCH_SIZE = 1 << 13
REMEMBERED_BYTES = 8 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder of the vocabularies or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class CachingEncoder:
    """Caches token IDs for up to ``REMEMBERED_BYTES`` of text chunks and tokenizes only the cache misses."""

    def __init__(self, tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        """``tokenize`` takes text chunks and returns their concatenated token IDs and per-chunk token counts."""
        self.tokenise = tokenize
        self.pieces, self.ids, self.sizes = pa.array(
            [], pa.string()
        ), *_flatten_id_lists([])

    def encode(self, chunks: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all chunks and the offsets that delimit each chunk."""
        cache_indices = self._places(chunks.dictionary)
        starts = sizes_to_offsets(self.sizes)[cache_indices]
        sizes = self.sizes[cache_indices]
        codes = chunks.indices.to_numpy()
        return self.ids[concat_ranges(starts[codes], sizes[codes])], sizes_to_offsets(
            sizes[codes]
        )

    def _places(self, unique_chunks: pa.Array) -> np.ndarray:
        # Evict the newest entries first, since frequent chunks tend to be cached early.
        while self.pieces.nbytes > REMEMBERED_BYTES:
            sizes = self.sizes[: len(self.sizes) // 2]
            self.pieces, self.ids, self.sizes = (
                self.pieces[: len(sizes)],
                self.ids[: sizes.sum()],
                sizes,
            )
        input_indices = pc.index_in(self.pieces, unique_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(len(misses))
        encoded = [
            self.tokenise(misses[part])
            for part in iter_text_slices(misses, ENCODE_BATCH_SIZE)
        ]
        ids, sizes = map(np.concatenate, zip((self.ids, self.sizes), *encoded))
        self.pieces, self.ids, self.sizes = (
            pa.concat_arrays([self.pieces, misses]),
            ids,
            sizes,
        )
        return cache_indices


class WordVocabulary(CachingEncoder):
    """Encodes words as if preceded by a space. A fallback token is a raw byte that is not a complete character."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        is_fallback: np.ndarray,
    ):
        super().__init__(
            lambda words: _flatten_id_lists(list(encode_words(words.to_pylist())))
        )
        self.is_fallback = is_fallback


def word_vocabulary(path: str) -> WordVocabulary:
    """Load a SentencePiece ``.model`` file or a ``.tiktoken`` file of BPE ranks."""
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        is_fallback = [
            processor.is_byte(token) or processor.is_unknown(token)
            for token in range(len(processor))
        ]
        return WordVocabulary(
            lambda words: processor.encode(words, num_threads=1), np.array(is_fallback)
        )
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_fallback = np.zeros(encoding.n_vocab, bool)
        is_fallback[[ranks[bytes([byte])] for byte in range(0x80, 0x100)]] = True
        return WordVocabulary(
            lambda words: (encoding.encode_ordinary(" " + word) for word in words),
            is_fallback,
        )
    raise ValueError(f"Expected a .model or .tiktoken file, not {path}")


class TextTokenizer:
    """Encodes whole texts to exactly the IDs that a ``tokenizers`` file produces with ``add_special_tokens=False``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # A bound method would create a reference cycle and keep the vocabulary in memory long after the task ends.
        self.chunks = CachingEncoder(
            partial(_encode_chunks, self.tokenizer, token_bytes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._is_plain_byte_level():
            encodings = (
                self.tokenizer.encode(text or "", add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids, sizes = _flatten_id_lists([encoding.ids for encoding in encodings])
            return ids, sizes_to_offsets(sizes)
        data, offsets = to_utf8_buffer(texts)
        is_boundary = _find_safe_split_points(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, chunk_offsets = self.chunks.encode(
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        return ids, chunk_offsets[np.searchsorted(boundaries, offsets)]

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                token.content.isascii() and set(token.content).isdisjoint(" \n.,")
                for token in added_tokens
            )
        )


class TaskLocalCache(dict):
    """A cache of lazily loaded vocabularies, keyed by path.

    Each task deserializes its own empty copy with its closure, so reused workers do not retain vocabularies.
    """

    def __init__(self, loader: Callable[[str], WordVocabulary | TextTokenizer]):
        self.load = loader

    def __missing__(self, path: str) -> WordVocabulary | TextTokenizer:
        return self.setdefault(path, self.load(path))


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    (encoding,) = tokenizer.encode_batch_fast(
        [chunks.to_pylist()], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.uint32)
    return ids, np.diff(
        np.searchsorted(sizes_to_offsets(token_bytes[ids]), to_utf8_buffer(chunks)[1])
    )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets at which ``BYTE_LEVEL_SPLIT`` always splits, regardless of context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = match_char_class(data, rb"[!-~]").copy()
    is_visible[1:] |= match_char_class(data, rb"[\xC3-\xDF]")[:-1]
    is_boundary[1:-1] = is_visible[:-1] & match_char_class(data, rb"[ \n]")[1:]
    is_boundary[1:-1] |= (
        match_char_class(data, rb"[A-Za-z]")[:-1] & match_char_class(data, rb"[.,]")[1:]
    )
    return is_boundary


def _flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )
