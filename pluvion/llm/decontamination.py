"""Benchmark decontamination: detect and drop training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns, window_clause, select_exprs
from pluvion.llm.corpus import DOC_KEY, ScratchDir, exclude_documents
from pluvion.llm.positional_index import PositionalIndex
from pluvion.session import materialize


def find_contamination_in_index(
    index: PositionalIndex, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Check an indexed corpus for overlap with benchmark items, which have the columns ``item_id`` and ``text``.

    Each item is split into n-grams of ``width`` words; a shorter item forms a single n-gram. A document word counts
    as a hit if it falls within an n-gram match returned by ``PositionalIndex.search``.

    For each indexed row, returns ``doc_id``, the document key, ``n_words``, ``n_hit``, ``contaminated`` and ``item_ids``
    (the distinct ids of the matching items, as sorted strings). Items without words never match. Items with a
    null id count towards hits but are not listed, and duplicate ids are listed once.
    """
    matches = index.search(
        select_exprs(benchmark, query_id="item_id", text="text"), width, slop
    )
    prev_max_end = f"max(end) {window_clause(DOC_KEY, ['start', 'end'], 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    hits = aggregate(
        with_columns(
            matches, n_new=f"greatest(end - greatest(start, {prev_max_end}), 0)"
        ),
        DOC_KEY,
        n_hit="sum(n_new)",
        item_ids="sort_array(collect_set(query_id))",
    )
    return select_exprs(
        index.documents().join(materialize(hits), DOC_KEY, "left"),
        "doc_id",
        *DOC_KEY,
        "n_words",
        n_hit="nvl(n_hit, 0)",
        item_ids="nvl(item_ids, array())",
        contaminated="n_hit IS NOT NULL",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Run ``find_contamination_in_index`` on a temporary index. See ``pluvion.llm.corpus`` for edge cases."""
    with ScratchDir(docs.sparkSession) as scratch:
        index = PositionalIndex.build(docs, scratch.new_path())
        return materialize(find_contamination_in_index(index, benchmark, width, slop))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, returning the remaining rows unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, width, slop).filter("contaminated")
    )
