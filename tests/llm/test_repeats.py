"""Test suffix tree and suffix array deduplication against brute-force reference implementations."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pluvion.llm.induced_sorting import permuted_lcp, build_suffix_array
from pluvion.llm.stretches import SPAN_SCHEMA, WindowConfig
from pluvion.llm.suffix_arrays import remove_repeated_bytes
from pluvion.llm.suffix_trees import partition_by_prefix, remove_repeated_passages
from pluvion.operators.bounded import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    deduplicate_and_sort,
    make_edge_case_documents,
    generate_text,
    count_by_columns,
    split_words,
)


def make_repetitive_corpus() -> list:
    """Build a corpus with exact and near duplicates, self-repeating texts, and one passage in many contexts."""
    passage = generate_text(1, 110)
    base_text = generate_text(2, 300)
    rng = random.Random(0)
    texts = [
        *(
            f"{generate_text(10 + i, i % 30)} {passage} {generate_text(100 + i, i % 23)}"
            for i in range(40)
        ),
        *[base_text] * 30,
        *(replace_random_words(base_text, seed, 1 + seed) for seed in range(8)),
        *(" ".join(rng.choices("ab", [9, 1], k=400)) for _ in range(4)),
        base_text.replace(" ", " \n"),
        "again " * 300,
        "x" * 400,
        "y" * 401,
        f"{generate_text(3, 90)} and {generate_text(3, 90)}",
        " ".join(passage.split()[:19]),
        " ".join(passage.split()[:20]),
        generate_text(908, 60),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize(
    ("session", "width", "leaves"),
    [("spark", 20, 50_000), ("strained", 20, 4), ("spark", 2, 900)],
)
def test_removes_repeated_passages_after_first_occurrence(
    request, session, width, leaves
):
    rows = make_repetitive_corpus()
    docs = documents(request.getfixturevalue(session), rows)
    expected_words = brute_force.deduplicate_word_ngrams(
        deduplicate_and_sort(docs), width
    )
    result = remove_repeated_passages(
        docs.selectExpr("*", "text AS original"), width, leaves
    ).collect()
    assert Counter((row.doc_id, row.original) for row in result) == Counter(rows)
    for row in result:
        words = split_words(row.original)
        assert split_words(row.text) == expected_words[row.doc_id, row.original]
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(split_words(row.text)),
        )
        assert sum(span.end - span.start for span in row.removed_spans) == row.n_removed
        assert row.n_removed or row.text == row.original


def test_preserves_whitespace_around_removed_passage(spark):
    rows = [
        (1, "a b c"),
        (2, "x\ty a  b\nc z\n"),
        (3, " u a b c\n"),
        (4, "a b c"),
        (5, "a b c v"),
    ]
    result = remove_repeated_passages(documents(spark, rows), width=3)
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: "x\ty z\n",
        3: " u\n",
        4: "",
        5: "v",
    }


def test_prefixes_are_extended_only_until_partition_fits_limit(spark):
    symbols = np.random.default_rng(0).choice(
        np.arange(1, 9, dtype=np.uint64), (600, 4), p=[0.79] + [0.03] * 7
    )
    records = [
        (doc_no, 0, 0, 1, 0, row.tobytes()) for doc_no, row in enumerate(symbols)
    ]
    suffixes = create_small_df(
        spark, records, f"{SPAN_SCHEMA}, lead int, content binary"
    )
    rows = partition_by_prefix(
        suffixes, WindowConfig(None, 8, width=4, anchor=3), limit=40
    ).collect()
    assert max(Counter(row.prefix for row in rows).values()) <= 40
    assert len({row.prefix for row in rows if symbols[row.doc_no, 0] == 2}) == 1
    assert len({(row.prefix, row.content) for row in rows}) == len(
        np.unique(symbols, axis=0)
    )


@pytest.mark.parametrize(
    ("session", "width", "shard"),
    [("spark", 400, 2 << 20), ("strained", 400, 8_000), ("spark", 7, 99_000)],
)
def test_removes_all_occurrences_of_repeated_byte_spans(request, session, width, shard):
    rows = make_repetitive_corpus()
    docs = documents(request.getfixturevalue(session), rows)
    expected = brute_force.deduplicate_byte_spans(deduplicate_and_sort(docs), width)
    result = remove_repeated_bytes(docs, width, shard)
    columns = (
        "doc_id",
        "kept_bytes",
        "size(removed_spans)",
        "n_bytes",
        "n_bytes - n_removed",
        "text IS NULL",
    )
    assert count_by_columns(result, *columns) == Counter(
        (
            doc[0],
            *expected[doc],
            len((doc[1] or "").encode()),
            len(expected[doc][0]),
            doc[1] is None,
        )
        for doc in rows
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=40),
    st.integers(1, 6),
    st.lists(st.integers(1, 255)),
)
def test_induced_sorting_matches_naive_suffix_sort(pattern, n_repeats, tail):
    symbols = [*pattern * n_repeats, *tail, 0]
    text = np.array(symbols, np.int16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert permuted_lcp(text, suffix_array)[suffix_array].tolist() == [0, *expected_lcp]
