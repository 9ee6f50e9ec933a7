"""Connected components of a graph represented as an edge DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, select_exprs
from pluvion.operators.lookup import Lookup
from pluvion.session import materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given ``left``/``right`` edges, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration hooks every node to its smallest neighbour, flattens the resulting trees by pointer jumping,
    and contracts the edges. Both loops take a logarithmic number of iterations. To limit skew, high-degree nodes
    only go through a min, which is partially aggregated before the shuffle, and a join to a materialized table.
    """
    active_edges, forests = _orient_edges(edges), []
    while True:
        forests.append(
            _compress_paths(aggregate(active_edges, ["node"], root="min(root)"))
        )
        active_edges, n_edges = materialize_with_metrics(
            _orient_edges(_contract_edges(active_edges, forests[-1]))
        )
        if not n_edges:
            return (
                forests[0]
                if len(forests) == 1
                else _compress_paths(reduce(DataFrame.unionByName, forests))
            )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` with the root of ``node_col``, defaulting to the node itself."""
    joined = df.join(
        select_exprs(roots, **{node_col: "node"}, _root="root"), node_col, "left"
    )
    return select_exprs(
        joined,
        *(column for column in df.columns if column != output_col),
        **{output_col: f"nvl(_root, {node_col})"},
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return select_exprs(
        edges.filter("left != right"),
        node="greatest(left, right)",
        root="least(left, right)",
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return with_root(with_root(edges, roots, "node", "left"), roots, "root", "right")


def _compress_paths(parents: DataFrame) -> DataFrame:
    forest = Lookup(parents, ["node"])
    while True:
        grandparents = with_root(forest.table, forest.side, "root", "higher")
        forest = Lookup(
            select_exprs(
                grandparents, "node", root="higher", moved="int(higher != root)"
            ),
            ["node"],
            ["moved"],
        )
        if not forest.totals["moved"]:
            return forest.side.drop("moved")
