"""An exact Jaccard similarity self-join on word shingles that uses set relations to avoid redundant comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

*Index-level skipping*: each posting list from ``pluvion.llm.shingles`` is divided into blocks of equal-sized sets,
sorted by shingle position. A probe skips blocks that fail the size filter, and stops scanning a block at the first
position that leaves too few shingles to reach the required overlap.

*Answer-level skipping*: each set is stored as a delta from a highly similar set, its *pivot*. Full sets are compared
only between pivots. Results for all other sets are derived from their pivots' results by applying the two deltas.

Identical sets are deduplicated before the join and represented by their earliest document. Shingles are compared by
a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns, select_exprs
from pluvion.llm.components import find_connected_components, with_root
from pluvion.llm.corpus import (
    DOC_KEY,
    Columns,
    ScratchDir,
    doc_id_expr,
    checkpoint_for_join,
    with_doc_key,
    map_groups,
    exclude_documents,
    wrap_rows,
)
from pluvion.llm.ragged import (
    changes,
    parent_indices,
    iter_batch_slices,
    concat_ranges,
    find_runs,
)
from pluvion.llm.shingles import (
    SET_KEY,
    SET_KEY_TYPE,
    ShingleConfig,
    build_prefix_index,
    summarize_sets,
    build_shingle_sets,
)
from pluvion.operators.ordering import limit_per_group
from pluvion.session import materialize

PAIRS_PER_BATCH = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, list_part: int = 1024
) -> DataFrame:
    """Return ``doc_id``, the document key, ``n_shingles``, ``component_id`` and ``is_first`` for each input row.

    A document's shingle set holds its distinct n-grams of ``width`` words, with ASCII letters lowercased; a shorter
    text is a single shingle. Two documents share an edge if their Jaccard similarity is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component (null only if all ids are null), and ``is_first``
    marks the component's earliest document. A text without words matches nothing. See ``pluvion.llm.corpus`` for
    other edge cases.

    Sets already connected through their pivots are not compared with each other, so runtime is linear in the size
    of a large near-duplicate cluster. Posting lists are split into partitions of about ``list_part`` entries.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        self_join = _SimilaritySelfJoin(
            docs, _build_shingle_config(width, similarity), list_part, scratch
        )
        pivot_edges = select_exprs(
            self_join.relations.filter("is_linked"), left="set", right="pivot"
        )
        pivot_components = find_connected_components(pivot_edges)
        edges = self_join.links(pivot_components)
        component_edges = materialize(
            with_root(
                with_root(edges, pivot_components, "left", "left"),
                pivot_components,
                "right",
                "right",
            )
        )
        members = with_root(self_join.members(), pivot_components, "set", "family")
        clusters = select_exprs(
            with_root(
                members, find_connected_components(component_edges), "family", "root"
            ),
            "doc_id",
            *DOC_KEY,
            n_shingles="CAST(size AS BIGINT)",
            component_id=doc_id_expr("root"),
            is_first=f"root = {SET_KEY}",
        )
        return materialize(clusters)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, list_part: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from each input row to its representative document.

    The pairs have ``left_id``, ``right_id`` (the later document) and ``similarity``; the mapping has ``doc_id`` and
    ``representative_id``. Matching follows the same rules as ``cluster_near_duplicates``. Prefer that function for
    large near-duplicate clusters, since the number of pairs grows quadratically with cluster size.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        self_join = _SimilaritySelfJoin(
            docs, _build_shingle_config(width, similarity), list_part, scratch
        )
        pairs = select_exprs(
            self_join.links(),
            left_id=doc_id_expr("left"),
            right_id=doc_id_expr("right"),
            similarity="similarity",
        )
        return materialize(pairs), materialize(
            select_exprs(
                self_join.members(), "doc_id", representative_id=doc_id_expr("set")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged row for the earliest document in each cluster found by ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(docs, width, similarity)
    earliest_docs = exclude_documents(docs, clusters.filter("NOT is_first"))
    duplicate_keys = checkpoint_for_join(
        aggregate(clusters.filter("is_first"), DOC_KEY, n="count(*)").filter("n > 1")
    )
    if duplicate_keys.isEmpty():
        return earliest_docs
    deduplicated = limit_per_group(
        wrap_rows(docs).join(duplicate_keys, DOC_KEY, "left_semi"),
        DOC_KEY,
        ["CAST(row AS STRING)"],
    )
    return exclude_documents(earliest_docs, duplicate_keys).union(
        deduplicated.select("row.*")
    )


class _SimilaritySelfJoin:
    """The materialized prefix index and pivot relations of a corpus, used to find similar pairs."""

    def __init__(
        self,
        docs: DataFrame,
        config: ShingleConfig,
        list_part: int,
        scratch: ScratchDir,
    ):
        self.shingling = config
        self.list_part = list_part
        self.scratch = scratch
        texts = with_doc_key(docs).select(*DOC_KEY, "text")
        self.summaries = scratch.store(summarize_sets(with_doc_key(docs), config))
        self.distinct_sets = materialize(
            aggregate(
                self.summaries.filter("size > 0"),
                ["fingerprint", "size"],
                set=f"min({SET_KEY})",
            )
        )
        sets_to_index = self.distinct_sets.select("set.*", "size")
        entries = scratch.store(
            build_prefix_index(texts, self.summaries, sets_to_index, config)
        )
        self.entries = scratch.store(
            entries.join(scratch.store(self._heads(entries)), "shingle")
        )
        pivot_candidates = checkpoint_for_join(
            _mode_by_group(self.entries, "set", "head").select("set.*", "head")
        )
        indexed_texts = texts.join(
            pivot_candidates, DOC_KEY, "left_semi"
        ).dropDuplicates(DOC_KEY)
        self.sets = scratch.store(build_shingle_sets(indexed_texts, config))
        self.relations = scratch.store(
            self._relations(select_exprs(pivot_candidates, set=SET_KEY, pivot="head"))
        )

    def members(self) -> DataFrame:
        """Return the summary of each input row with its representative ``set``."""
        joined = self.summaries.join(
            self.distinct_sets, ["fingerprint", "size"], "left"
        )
        return select_exprs(
            joined, "doc_id", *DOC_KEY, "size", set=f"nvl(set, {SET_KEY})"
        )

    def links(self, components: DataFrame | None = None) -> DataFrame:
        """Return similar pairs of sets, excluding pairs within the same component if ``components`` is given."""
        entries = with_columns(self.entries, family="set")
        entries = (
            entries
            if components is None
            else with_root(entries, components, "set", "family")
        )
        pairs = self._candidates(entries)
        for side in ("left", "right"):
            relation_columns = {
                side: "set",
                f"{side}_size": "size",
                f"{side}_pivot": "pivot",
                f"{side}_changes": "changes",
            }
            pairs = pairs.join(select_exprs(self.relations, **relation_columns), side)
        max_difference = self.shingling.allowed_difference("left_size + right_size")
        pairs = self.scratch.store(
            with_columns(
                pairs,
                one="least(left_pivot, right_pivot)",
                other="greatest(left_pivot, right_pivot)",
            )
        )
        # Compare the pivots using a threshold loose enough to cover all the sets derived from them.
        pivot_pairs = aggregate(
            pairs.filter("one != other"),
            ["one", "other"],
            reach=f"max({max_difference} + size(left_changes || right_changes))",
        )
        pivot_matches = self.scratch.store(
            self._compared(pivot_pairs, "one", "other").filter("size(changes) <= reach")
        )
        derived_pairs = pairs.join(
            pivot_matches.select("one", "other", "changes"), ["one", "other"]
        ).unionByName(
            with_columns(
                pairs.filter("one = other"), changes="CAST(array() AS ARRAY<BIGINT>)"
            )
        )
        pair_deltas = with_columns(
            derived_pairs, own=_symmetric_difference("left_changes", "right_changes")
        )
        pair_differences = with_columns(
            pair_deltas,
            difference="size(changes) + size(own) - 2 * size(array_intersect(changes, own))",
        )
        jaccard = "(left_size + right_size - difference) / (left_size + right_size + difference)"
        return select_exprs(
            pair_differences.filter(f"difference <= {max_difference}"),
            "left",
            "right",
            similarity=jaccard,
        )

    def _heads(self, entries: DataFrame) -> DataFrame:
        """Return the posting lists that can yield a pair, each with the set that has the fewest rarer shingles for its size."""
        posting_lists = aggregate(
            entries,
            ["shingle"],
            head="min(struct(position / size, set)).set",
            is_useful=f"count(*) > 1 AND any({self.shingling.in_prefix(against_larger=True)})",
        )
        return posting_lists.filter("is_useful").drop("is_useful")

    def _relations(self, pivot_candidates: DataFrame) -> DataFrame:
        """Encode each set as ``changes`` from a ``pivot``: the candidate if the delta is small enough, else the set itself."""
        compared = self._compared(pivot_candidates, "set", "pivot")
        is_linked = f"size(changes) <= {self.shingling.allowed_difference('set_size + pivot_size')}"
        use_pivot = f"{is_linked} OR 2 * size(changes) < set_size"
        return select_exprs(
            compared,
            "set",
            size="set_size",
            pivot=f"IF({use_pivot}, pivot, set)",
            changes=f"IF({use_pivot}, changes, array())",
            is_linked=is_linked,
        )

    def _compared(self, pairs: DataFrame, one: str, other: str) -> DataFrame:
        """Add the size of both sets in each pair, and their symmetric difference as ``changes``."""
        for side in (one, other):
            set_columns = {
                side: "set",
                f"{side}_size": "size(shingles)",
                f"{side}_shingles": "shingles",
            }
            pairs = pairs.join(select_exprs(self.sets, **set_columns), side)
        shingle_columns = f"{one}_shingles", f"{other}_shingles"
        return with_columns(
            pairs,
            changes=f"IF({one} = {other}, array(), {_symmetric_difference(*shingle_columns)})",
        ).drop(*shingle_columns)

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs from the posting lists.

        Long lists are partitioned, and sets outside a list's largest component (``family``) probe every partition.
        """
        posting_lists = _mode_by_group(entries, "shingle", "family").filter(
            "n_values > 1"
        )
        posting_lists = checkpoint_for_join(
            select_exprs(
                posting_lists,
                "shingle",
                largest="family",
                parts=f"int(ceil(n_rows / {self.list_part}))",
            )
        )
        partitioned = with_columns(
            entries.join(posting_lists, "shingle"),
            home="pmod(hash(set), parts)",
            probes="family != largest",
        )
        replicated = with_columns(
            partitioned, part="explode(IF(probes, sequence(0, parts - 1), array(home)))"
        )
        columns = [
            "shingle",
            "part",
            "set",
            "family",
            "size",
            "position",
            "previous",
            "probes",
        ]
        config = self.shingling
        return map_groups(
            select_exprs(replicated, *columns, is_listed="part = home"),
            ["shingle", "part"],
            lambda postings: probe_posting_lists(postings, config),
            f"left {SET_KEY_TYPE}, right {SET_KEY_TYPE}",
        ).distinct()


def probe_posting_lists(entries: pa.Table, config: ShingleConfig) -> Iterator[Columns]:
    """Yield pairs of sets from different components whose first common shingle may be in one of these posting lists."""
    size, position, previous = (
        entries[name].to_numpy().astype(np.int64)
        for name in ("size", "position", "previous")
    )
    list_keys = (
        np.cumsum(changes(entries["shingle"].to_numpy(), entries["part"].to_numpy()))
        << 32
    )
    (set_rows, set_codes), (_, component_codes) = _factorize_keys(
        entries["set"]
    ), _factorize_keys(entries["family"])
    is_probe = entries["probes"].to_numpy()

    indexed_rows = np.flatnonzero(entries["is_listed"].to_numpy())
    indexed_rows = indexed_rows[
        np.lexsort((position[indexed_rows], (list_keys + size)[indexed_rows]))
    ]
    block_starts, block_lengths = find_runs((list_keys + size)[indexed_rows])
    block_keys = (list_keys + size)[indexed_rows[block_starts]]
    position_keys = (parent_indices(block_lengths) << 32) + position[indexed_rows]

    probes = np.flatnonzero(is_probe)
    first_block = np.searchsorted(
        block_keys, list_keys[probes] + config.smallest_partner(size[probes])
    )
    max_size = np.minimum(config.largest_partner(size[probes]), size.max())
    n_blocks = (
        np.searchsorted(block_keys, list_keys[probes] + max_size, "right") - first_block
    )
    for probe_batch in iter_batch_slices(n_blocks, PAIRS_PER_BATCH):
        probe = np.repeat(probes[probe_batch], n_blocks[probe_batch])
        block = concat_ranges(first_block[probe_batch], n_blocks[probe_batch])
        candidate_size = block_keys[block] - list_keys[probe]
        min_overlap = config.required_overlap(size[probe] + candidate_size)
        n_read = (
            np.searchsorted(
                position_keys, (block << 32) + candidate_size - min_overlap, "right"
            )
            - block_starts[block]
        )
        n_read[size[probe] - position[probe] < min_overlap] = 0
        for scan_batch in iter_batch_slices(n_read, PAIRS_PER_BATCH):
            query = np.repeat(probe[scan_batch], n_read[scan_batch])
            candidate = indexed_rows[
                concat_ranges(block_starts[block[scan_batch]], n_read[scan_batch])
            ]
            # Skip duplicates: sets sharing the previous shingle pair up in an earlier list, and two probes would pair up twice.
            is_new = (previous[query] != previous[candidate]) & (
                (set_codes[query] < set_codes[candidate]) | ~is_probe[candidate]
            )
            is_new &= component_codes[query] != component_codes[candidate]
            query = set_codes[query[is_new]]
            candidate = set_codes[candidate[is_new]]
            left, right = np.divmod(
                np.unique(
                    np.minimum(query, candidate) * len(set_codes)
                    + np.maximum(query, candidate)
                ),
                len(set_codes),
            )
            yield {
                "left": entries["set"].take(set_rows[left]),
                "right": entries["set"].take(set_rows[right]),
            }


def _factorize_keys(keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in key order, and the zero-based dense rank of each row's key."""
    doc_no, variant = (field.to_numpy() for field in keys.flatten())
    order = np.lexsort((variant, doc_no))
    is_new = changes(doc_no[order], variant[order])
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_new) - 1
    return order[is_new], codes


def _mode_by_group(df: DataFrame, group_key: str, value: str) -> DataFrame:
    counts = aggregate(df, [group_key, value], n="count(*)")
    most_frequent = {value: f"min(struct(-n, {value})).{value}"}
    return aggregate(
        counts, [group_key], **most_frequent, n_rows="sum(n)", n_values="count(*)"
    )


def _symmetric_difference(one: str, other: str) -> str:
    return f"array_except({one}, {other}) || array_except({other}, {one})"


def _build_shingle_config(width: int, similarity: float) -> ShingleConfig:
    return ShingleConfig(width, Fraction(similarity).limit_denominator(1_000_000))
