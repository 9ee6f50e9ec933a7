"""Pipeline from raw documents to packed training sequences, built on the ``pluvion.llm`` operators.

Each stage takes a session, the previous stage's output and the input table directory. All stages but the last
preserve their input columns, whatever their names. Each stage can also run standalone on arbitrary rows:

- Null or empty text is dropped by the quality rules, kept by the next three stages and packed as the end token.
- Text is processed in full, regardless of length. Null ids are preserved and sort last.
- Duplicate rows are removed by the near-duplicate stage and preserved by the others. When different texts share
  an id, a hash of the text breaks the tie.
- Documents with a null language are evaluated by their script. Nulls in other columns pass through.
- Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.llm.corpus import materialize_parquet, unwrap_rows, wrap_rows
from pluvion.llm.decontamination import drop_contaminated
from pluvion.llm.fertility import drop_low_quality
from pluvion.llm.jaccard import drop_near_duplicates
from pluvion.llm.jobs import TRAINING_VOCABULARY, read_benchmark, read_documents
from pluvion.llm.packing import pack_documents
from pluvion.llm.suffix_trees import remove_repeated_passages
from pluvion.llm.vocabularies import vocabulary_path
from pluvion.session import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, update ``n_chars`` and drop documents that lose all their words."""
    deduped_df = remove_repeated_passages(wrap_rows(docs), width=20).filter(
        "n_removed < n_words OR n_words = 0"
    )
    length_exprs = (
        {"n_chars": "IF(n_removed > 0, length(text), row.n_chars)"}
        if "n_chars" in docs.columns
        else {}
    )
    return unwrap_rows(deduped_df, text="text", **length_exprs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir), width=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning each chunk with its ids and position."""
    return pack_documents(docs, vocabulary_path(TRAINING_VOCABULARY), capacity=1024)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage's output is written to a new Parquet table in ``out_dir`` (default: the shared directory) and read back.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
