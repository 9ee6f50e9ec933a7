"""Deterministic, size-bounded text samples for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pluvion.functions.sql import aggregate, with_columns, select_exprs
from pluvion.llm.corpus import checkpoint_for_join, with_doc_key
from pluvion.session import materialize


def build_sample_candidates(
    docs: DataFrame, label_expr: str = "CAST(NULL AS INT)"
) -> DataFrame:
    """Return the row metadata that ``bounded_sample`` needs, computing ``label`` from a SQL expression."""
    keyed_docs = with_doc_key(docs, label=label_expr)
    return select_exprs(
        keyed_docs,
        "doc_id",
        "label",
        text_hash="xxhash64(text)",
        n_bytes="nvl(octet_length(text), 0)",
    )


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, labels other than 0 or 1, and IDs with conflicting labels."""
    typed = select_exprs(
        labels, doc_id="CAST(doc_id AS BIGINT)", label="CAST(label AS INT)"
    )
    valid = typed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return (
        aggregate(valid, ["doc_id"], label="max(label)", lowest="min(label)")
        .filter("label = lowest")
        .drop("lowest")
    )


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the sample candidates that have a valid binary label. The join does not shuffle any text."""
    return (
        build_sample_candidates(docs)
        .drop("label")
        .join(checkpoint_for_join(clean_binary_labels(labels)), "doc_id")
    )


def bounded_sample(
    docs: DataFrame,
    candidates: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample up to ``max_rows`` and ``max_bytes``, returning the full ``text``, ``label`` and sort key ``draw``.

    ``draw`` is derived from a hash of the text, so duplicates are sampled once and the result does not depend on the
    table's physical layout. A text that would exceed the byte limit is skipped. If ``balanced``, the sample is
    stratified so that each label gets about the same number of rows.
    """
    spark = docs.sparkSession
    candidates = materialize(
        with_columns(candidates, stratum="label" if balanced else "0")
    )
    with_counts = candidates.join(
        checkpoint_for_join(
            aggregate(candidates, ["stratum"], n="count(DISTINCT text_hash)")
        ),
        "stratum",
    )
    # The draw approximates the row's rank in its stratum, so filtering on it leaves few rows to sort.
    draws = select_exprs(
        with_counts,
        "text_hash",
        "label",
        "n_bytes",
        draw="pmod(xxhash64(text_hash), 1L << 52) / (1L << 52) * n",
    )
    top_rows = (
        draws.filter(f"draw <= {max_rows}")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
        .toArrow()
    )
    within_limit = []
    for n_bytes in top_rows["n_bytes"].to_pylist():
        within_limit.append(n_bytes <= max_bytes)
        max_bytes -= n_bytes * within_limit[-1]
    sampled = spark.createDataFrame(
        top_rows.filter(pa.array(within_limit, pa.bool_())), draws.schema
    )
    texts = select_exprs(with_doc_key(docs), "text", text_hash="xxhash64(text)").join(
        broadcast(sampled), "text_hash"
    )
    return texts.dropDuplicates(["text_hash", "label"]).select("text", "label", "draw")


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect rows derived from a ``bounded_sample`` to the driver in a deterministic order."""
    return sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
