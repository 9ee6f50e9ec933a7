"""Test that the Jaccard similarity join finds exactly the same matches as an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from pluvion.llm import jaccard
from pluvion.llm.components import find_connected_components
from pluvion.llm.shingles import ShingleConfig
from pluvion.operators.bounded import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    deduplicate_and_sort,
    make_edge_case_documents,
    generate_text,
    count_by_columns,
)


def make_near_duplicate_corpus() -> list:
    """Build a corpus with exact duplicates and near duplicates on both sides of the similarity threshold.

    It also includes a chain of successive edits, prefixes of one text, and texts with few distinct words.
    """
    base_text = generate_text(1, 200)
    edit_chain = [generate_text(2, 150)]
    prefix_words = generate_text(3, 60).split()
    rng = random.Random(0)
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 100 + seed, 2))
    texts = [
        *[base_text] * 20,
        base_text.upper(),
        *(replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(50)),
        *edit_chain,
        *(
            " ".join(prefix_words[:length])
            for length in (1, 2, 3, 3, 4, 5, 19, 20, 23, 37, 43, 60)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(40)),
        *(
            f"{generate_text(4, 120)} {generate_text(200 + i, 3 * i)}"
            for i in range(12)
        ),
        generate_text(908, 60),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize(
    ("session", "width", "percent", "list_part"),
    [("spark", 4, 85, 1024), ("strained", 5, 80, 7)],
)
def test_clusters_match_connected_components(
    request, session, width, percent, list_part
):
    rows = make_near_duplicate_corpus()
    docs = documents(request.getfixturevalue(session), rows)
    roots = brute_force.earliest_linked(deduplicate_and_sort(docs), width, percent)
    clusters_df = jaccard.cluster_near_duplicates(docs, width, percent / 100, list_part)
    assert count_by_columns(
        clusters_df, "doc_id", "n_shingles", "component_id", "is_first"
    ) == Counter(
        (
            doc[0],
            len(brute_force.get_shingles(doc[1], width)),
            roots[doc][0],
            roots[doc] == doc,
        )
        for doc in rows
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_corpus()
    docs = documents(spark, rows)
    canonical_docs = {
        brute_force.get_shingles(doc[1], 4): doc
        for doc in reversed(deduplicate_and_sort(docs))
    }
    expected = brute_force.links(
        [doc for doc in deduplicate_and_sort(docs) if doc in canonical_docs.values()],
        4,
        85,
    )
    pairs_df, members_df = jaccard.find_similar_pairs(docs, 4, 0.85, list_part=16)
    assert 0.85 in expected.values()
    assert count_by_columns(pairs_df, "*") == Counter(
        (left[0], right[0], similarity)
        for (left, right), similarity in expected.items()
    )
    shingle_sets = {doc: brute_force.get_shingles(doc[1], 4) for doc in rows}
    assert count_by_columns(members_df, "*") == Counter(
        (doc[0], (canonical_docs[shingle_sets[doc]] if shingle_sets[doc] else doc)[0])
        for doc in rows
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_map_groups = jaccard.map_groups

    def map_groups_spy(*args):
        candidates = original_map_groups(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    rows = [
        (seed, replace_random_words(generate_text(1, 300), seed, 1 + seed % 2))
        for seed in range(600)
    ]
    assert count_by_columns(
        jaccard.cluster_near_duplicates(documents(spark, rows)), "component_id"
    ) == {(0,): 600}
    assert sum(candidate_counts) < len(rows)


def test_probe_prunes_blocks_by_size_and_postings_by_position():
    sizes_and_positions = [
        (100, 0),
        (100, 11),
        (100, 12),
        (80, 0),
        (80, 1),
        (79, 0),
        (125, 25),
        (126, 0),
    ]
    postings = [
        {
            "shingle": 1,
            "part": 0,
            "size": size,
            "position": position,
            "previous": doc_no,
        }
        | dict.fromkeys(["set", "family"], {"doc_no": doc_no, "variant": 0})
        | {"probes": doc_no == 0, "is_listed": True}
        for doc_no, (size, position) in enumerate(sizes_and_positions)
    ]
    (pairs,) = jaccard.probe_posting_lists(
        pa.Table.from_pylist(postings), ShingleConfig(5, Fraction(4, 5))
    )
    assert [key["doc_no"] for key in pairs["right"].to_pylist()] == [1, 3, 6]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, "left long, right long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )
