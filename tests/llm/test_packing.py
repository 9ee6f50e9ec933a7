"""Test that packing preserves every token and dominance reduction preserves the optimal bin count."""

from __future__ import annotations

import weakref
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pluvion.llm.bin_packing import best_fit_decreasing, pack_bins, reduce_by_dominance
from pluvion.llm.jobs import TRAINING_VOCABULARY
from pluvion.llm.packing import assemble_sequences, pack_documents
from pluvion.llm.vocabularies import TextTokenizer, vocabulary_path
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_by_columns,
)

CAPACITY = 20
SIZES_STRATEGY = st.lists(st.integers(1, CAPACITY) | st.integers(4, 10), max_size=10)
TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085.,'aéя東7",
    "  ",
    "'s",
    "Zo",
    "<|endoftext|>",
]

get_text_tokenizer = cache(TextTokenizer)


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    """Return the minimum bin count by exhaustive search; ``rooms`` holds each open bin's remaining capacity."""
    if not sizes:
        return len(rooms)
    placements = [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


@settings(max_examples=400, deadline=None, database=None)
@given(SIZES_STRATEGY)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining = reduce_by_dominance(Counter(sizes), CAPACITY)
    remaining = sorted(Counter(remaining).elements(), reverse=True)
    assert sorted(
        [*remaining, *(size for pattern in fixed_bins.elements() for size in pattern)]
    ) == sorted(sizes)
    assert all(sum(pattern) <= CAPACITY for pattern in fixed_bins)
    assert fixed_bins.total() + fewest_bins(tuple(remaining)) == fewest_bins(
        tuple(sorted(sizes, reverse=True))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(SIZES_STRATEGY, st.integers(1, 7))
def test_best_fit_on_counts_matches_per_item_best_fit(sizes, n_copies):
    loads = []
    for size in sorted(sizes * n_copies, reverse=True):
        loads = sorted([*filter(None, loads), 0], reverse=True)
        loads[
            next(i for i, load in enumerate(loads) if load + size <= CAPACITY)
        ] += size
    packing = best_fit_decreasing(Counter(sizes * n_copies), CAPACITY)
    assert sorted(map(sum, packing.elements())) == sorted(filter(None, loads))


def test_dominance_reduction_packs_singletons_pairs_and_triples_in_bulk():
    n_copies = 10**12
    fixed_bins, remaining = reduce_by_dominance(
        dict.fromkeys([99, 70, 30, 52, 25, 22], n_copies), 100
    )
    assert (fixed_bins, remaining) == (
        {(99,): n_copies, (70, 30): n_copies, (52, 25, 22): n_copies},
        {},
    )
    assert pack_bins({1: n_copies}, 100) == {(1,) * 100: n_copies // 100}


@pytest.mark.parametrize("name", [TRAINING_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunk_caching_preserves_token_ids(name, texts):
    tokenizer = get_text_tokenizer(vocabulary_path(name))
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("pluvion.llm.vocabularies.REMEMBERED_BYTES", 1_500)
    tokenizer = TextTokenizer(vocabulary_path(TRAINING_VOCABULARY))
    for text in (generate_text(seed, 100) for seed in range(20)):
        assert (
            tokenizer.encode(pa.array([text]))[0].tolist()
            == tokenizer.tokenizer.encode(text).ids
        )
        assert tokenizer.chunks.pieces.nbytes < 3_000


def test_packed_sequences_contain_all_document_tokens(spark, strained):
    rows = [
        *((seed, generate_text(seed, seed % 70)) for seed in range(300)),
        *make_edge_case_documents(),
    ]
    path = vocabulary_path(TRAINING_VOCABULARY)
    capacity = 64
    packed_df = pack_documents(documents(spark, rows), path, capacity)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        token_ids = [
            *get_text_tokenizer(path)
            .tokenizer.encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            expected[
                doc_id,
                piece,
                max(end - capacity, 0),
                tuple(token_ids[max(end - capacity, 0) : end]),
            ] += 1
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("sequence_id", "offset").collect():
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert (row.offset, row.ids_crc32) == (
            sequence_lengths[row.sequence_id],
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        sequence_lengths[row.sequence_id] += row.length
        actual[row.doc_id, row.piece, row.start, tuple(token_ids)] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / capacity

    repacked_df = pack_documents(
        documents(strained, rows[::-1]), path, capacity, with_ids=False
    )
    assert count_by_columns(repacked_df, "*") == count_by_columns(
        packed_df.drop("ids"), "*"
    )


def test_tokenizer_is_freed_when_last_reference_is_deleted():
    tokenizer = TextTokenizer(vocabulary_path(TRAINING_VOCABULARY))
    tokenizer.encode(pa.array(["a few words"]))
    cache_ref = weakref.ref(tokenizer.chunks)
    del tokenizer
    assert cache_ref() is None
