"""Test that positional index phrase search returns exactly the same matches as a full scan."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pluvion.llm.decontamination import find_contamination_in_index
from pluvion.llm.positional_index import PositionalIndex
from pluvion.operators.bounded import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_by_columns,
)

QUESTION = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:25])),
    (10, "Short, ÉTÉ item"),
    (3, "a a b a a a b b a a a"),
    (4, "?!"),
    (5, None),
    (None, generate_text(905, 12)),
]


@pytest.fixture(scope="module")
def rows() -> list:
    rng = random.Random(0)
    texts = [
        f"{generate_text(2, 40)} {', '.join(QUESTION).upper()}. {generate_text(3, 9)}",
        " ".join(QUESTION[:9]),
        " ".join(QUESTION[9:18]),
        " ".join([*QUESTION[:6], "one", "two", *QUESTION[6:12]]),
        " ".join([*QUESTION[:6], "one", "two", "three", *QUESTION[6:12]]),
        "short ÉTÉ_item and short été item",
        *(" ".join(rng.choices("ab", [2, 1], k=300)) for _ in range(5)),
    ]
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory) -> PositionalIndex:
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(
        documents(spark, rows).orderBy("doc_id"), path, segment_bytes=2_000
    )
    return PositionalIndex.load(spark, path)


@pytest.mark.parametrize(("width", "slop"), [(10, 0), (10, 2), (1, 0), (4, 1)])
def test_index_hits_match_full_scan(spark, rows, index, width, slop):
    contamination_df = find_contamination_in_index(
        index,
        create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string"),
        width,
        slop,
    )
    expected_hits = [
        (
            doc_id,
            *brute_force.find_benchmark_matches(text, BENCHMARK_ITEMS, width, slop),
        )
        for doc_id, text in rows
    ]
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "array_join(item_ids, ',')",
        "contaminated",
    )
    assert count_by_columns(contamination_df, *columns) == Counter(
        (*hit, hit[2] > 0) for hit in expected_hits
    )


def test_search_locates_full_queries_across_multiple_blocks(spark, index):
    queries = create_small_df(spark, BENCHMARK_ITEMS[:3], "query_id long, text string")
    matches = count_by_columns(
        index.search(queries, block_bytes=150), "doc_id", "query_id", "start", "end"
    )
    assert matches == Counter([(0, "2", 40, 70), (0, "10", 45, 65), (5, "10", 0, 3)])


def test_empty_benchmark_flags_no_documents(spark, rows, index):
    contamination_df = find_contamination_in_index(
        index, create_small_df(spark, [], "item_id long, text string")
    )
    assert count_by_columns(contamination_df, "contaminated") == {(False,): len(rows)}
