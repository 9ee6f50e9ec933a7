"""Jobs that run the corpus operators on the ``documents``, ``benchmark`` and ``labels`` tables in a data directory.

Each job reports on every row of ``documents``. Reports contain digests instead of text; call the operators directly
to get the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvion.functions.sql import select_exprs, quoted
from pluvion.llm.corpus import with_doc_key
from pluvion.llm.decontamination import find_contamination
from pluvion.llm.fertility import COUNT_COLUMNS, TOKEN_METRICS, evaluate_quality
from pluvion.llm.jaccard import cluster_near_duplicates
from pluvion.llm.language import LanguageIdentifier
from pluvion.llm.packing import pack_documents
from pluvion.llm.quality_classifier import QualityClassifier
from pluvion.llm.sharding import hilbert_shards
from pluvion.llm.suffix_arrays import remove_repeated_bytes
from pluvion.llm.suffix_trees import remove_repeated_passages
from pluvion.llm.toxicity import ToxicityClassifier
from pluvion.llm.vocabularies import vocabulary_path
from pluvion.sources.tables import get_table_path

TRAINING_VOCABULARY = "byte_bpe_50k.json"

# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def fertility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, tokenizer fertility and whether it passes the quality filters."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *TOKEN_METRICS,
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of words in previously seen 20-grams, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), width=20)
    normalized_text = f"trim(regexp_replace(nvl(text, ''), {quoted(IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    return select_exprs(
        deduplicated,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2({normalized_text}, 256)",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of words in benchmark 10-grams, and a digest of the matching item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), width=10
    )
    item_columns = {
        "n_items": "CAST(size(item_ids) AS BIGINT)",
        "items_sha256": "sha2(array_join(item_ids, ','), 256)",
    }
    return select_exprs(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        **item_columns,
        contaminated="contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out the labels of one of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    scores = ToxicityClassifier.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    ).score(docs)
    return select_exprs(
        scores,
        "doc_id",
        held_out=held_out,
        score="score",
        predicted="int(score >= 0.5)",
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of bytes in duplicated 400-byte substrings, and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_documents(spark, data_dir), width=400)
    summary_columns = {
        "n_spans": "CAST(size(removed_spans) AS BIGINT)",
        "kept_sha256": "sha2(kept_bytes, 256)",
    }
    return select_exprs(
        deduplicated, "doc_id", "n_bytes", "n_removed", **summary_columns
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a training sequence of up to 1,024 tokens."""
    return pack_documents(
        read_documents(spark, data_dir),
        vocabulary_path(TRAINING_VOCABULARY),
        1024,
        with_ids=False,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.85."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), width=4, similarity=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.fit(docs.filter(f"NOT {held_out}")).identify(docs)
    return select_exprs(
        predictions,
        "doc_id",
        held_out=held_out,
        lang_pred="lang_pred",
        score="score",
        family="family",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out the labels of one of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    scores = QualityClassifier.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    ).score(docs)
    return select_exprs(
        scores,
        "doc_id",
        held_out=held_out,
        score="score",
        predicted="int(score >= 0.7)",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, along a Hilbert curve over language, source and size."""
    doc_metadata = select_exprs(
        with_doc_key(read_documents(spark, data_dir), lang="lang", source="source"),
        "doc_id",
        "lang",
        "source",
        size="nvl(octet_length(text), 0) + 8L",
        text_crc32="crc32(nvl(text, ''))",
    )
    sharded = hilbert_shards(
        doc_metadata,
        ["lang", "source", "size"],
        n_shards=24,
        tie_break="struct(text_crc32, doc_id)",
    )
    shard_columns = {
        "law": "'rows'",
        "shard": "shard",
        "slot": "slot",
        "grown_shard": "CAST(NULL AS INT)",
    }
    return select_exprs(
        sharded,
        "doc_id",
        "size",
        "text_crc32",
        **shard_columns,
        curve_index="curve_index",
    )


def _in_fold(fold: int, of: int) -> str:
    """Return a SQL predicate for rows whose ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return f"(crc32(CAST(doc_id AS STRING)) % {of} <=> {fold})"


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: str
) -> DataFrame:
    return select_exprs(
        spark.read.parquet(get_table_path(data_dir, "labels")).filter(
            f"NOT {held_out}"
        ),
        "doc_id",
        label=label_column,
    )
