"""Test the jobs and pipeline on the supplied tables, edge-case rows, conflicting column names and empty input."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pluvion.llm import jobs
from pluvion.llm.fertility import COUNT_COLUMNS
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    count_by_columns,
    split_words,
)
from tests.support import read_records, side_by_side

JOBS = [
    jobs.near_duplicate_classes,
    jobs.fertility_report,
    jobs.repeated_passage_report,
    jobs.contamination_report,
    jobs.toxicity_scores,
    jobs.repeated_byte_report,
    jobs.packing_plan,
    jobs.language_predictions,
    jobs.quality_scores,
    jobs.shard_assignment,
]
PIPELINE_STAGES = [stage for _, stage in corpus_pipeline.STAGES]
CONFLICTING_COLUMN_NAMES = "row doc_no variant result starts n n_words n_removed kept label score set size shard length a.b".split()


def sha256_hex(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pairs(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Return a table's (id, text) pairs, sorted by id."""
    return sorted(tuple(row.values())[:2] for row in read_records(data_dir, table_name))


def index_by_doc_id(table: pa.Table, *columns: str) -> dict:
    return {
        row["doc_id"]: tuple(row[name] for name in columns) for row in table.to_pylist()
    }


def write_edge_case_tables(output_dir: Path, is_empty: bool) -> str:
    doc_ids, texts = zip(*make_edge_case_documents())
    languages = ["en", None, "fr"] * len(doc_ids)
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "lang": languages[: len(doc_ids)],
            "source": languages[1 : len(doc_ids) + 1],
            "n_chars": [text and len(text) or None for text in texts],
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, ["clash"] * len(doc_ids)),
        },
        "benchmark": {
            "item_id": [1, None, 2],
            "text": [generate_text(906, 12), "never seen", None],
            "query_id": [0, 0, 0],
        },
        "labels": {
            "doc_id": [900, 903, 903, 905, None],
            "quality": [0, 1, 1, None, 1],
            "toxic": [None, 0, 1, 1, 1],
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns)[: 0 if is_empty else None], output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path to a dataset with about 100 held-out documents per rare label."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def folders(tmp_path_factory, small_dir, large_dir) -> dict[str, str]:
    generated_dirs = {
        dataset: write_edge_case_tables(
            tmp_path_factory.mktemp(dataset), dataset == "empty"
        )
        for dataset in ("odd", "empty")
    }
    return {
        **generated_dirs,
        "small": small_dir,
        "large": large_dir,
        "out": str(tmp_path_factory.mktemp("pipeline")),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    def run_case(case: tuple) -> pa.Table:
        step, data_dir = case[0], folders[case[1]]
        if step is corpus_pipeline.run:
            return step(spark, data_dir, out_dir=folders["out"]).toArrow()
        if step in PIPELINE_STAGES:
            return step(spark, jobs.read_documents(spark, data_dir), data_dir).toArrow()
        return step(spark, data_dir).toArrow()

    classifier_jobs = (
        jobs.toxicity_scores,
        jobs.language_predictions,
        jobs.quality_scores,
    )
    cases = [
        (corpus_pipeline.run, "small"),
        *((job, "large" if job in classifier_jobs else "small") for job in JOBS),
        *(
            (step, dataset)
            for step in (*JOBS, *PIPELINE_STAGES)
            for dataset in ("odd", "empty")
        ),
    ]
    with side_by_side(run_case, cases) as wait_for:
        yield lambda *case: wait_for(case)


def test_fertility_report(result, small_dir):
    report = result(jobs.fertility_report, "small")
    expected = {}
    for doc_id, text in pairs(small_dir):
        n_words, *_, n_repeated = word_stats = brute_force.compute_word_stats(text)
        expected[doc_id] = (*word_stats, n_words < 50 or 2 * n_repeated > n_words)
    assert index_by_doc_id(report, *COUNT_COLUMNS, "base_failed") == expected
    quality_flags = index_by_doc_id(report, "base_failed", "kept")
    assert (True, True) not in quality_flags.values() and (
        False,
        False,
    ) in quality_flags.values()
    assert all(
        any(quality_flags[row["doc_id"]])
        for row in read_records(small_dir, "labels")
        if row["quality"]
    )


def test_repeated_passage_report(result, small_dir):
    expected = {
        doc_id: (
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            sha256_hex(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in brute_force.deduplicate_word_ngrams(
            pairs(small_dir), 20
        ).items()
    }
    assert (
        index_by_doc_id(
            result(jobs.repeated_passage_report, "small"),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


def test_repeated_byte_report(result, small_dir):
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            n_spans,
            sha256_hex(retained_bytes),
        )
        for (doc_id, text), (
            retained_bytes,
            n_spans,
        ) in brute_force.deduplicate_byte_spans(pairs(small_dir), 400).items()
    }
    report = result(jobs.repeated_byte_report, "small")
    assert (
        index_by_doc_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_contamination_report(result, small_dir):
    benchmark_items = pairs(small_dir, "benchmark")
    expected = {}
    for doc_id, text in pairs(small_dir):
        n_words, n_hit, item_ids = brute_force.find_benchmark_matches(
            text, benchmark_items, 10
        )
        expected[doc_id] = (
            n_words,
            n_hit,
            item_ids.count(",") + bool(item_ids),
            sha256_hex(item_ids),
            n_hit > 0,
        )
    report = result(jobs.contamination_report, "small")
    assert (
        index_by_doc_id(
            report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )


def test_near_duplicate_classes(result, small_dir):
    expected = {
        doc_id: (len(brute_force.get_shingles(text, 4)), root[0])
        for (doc_id, text), root in brute_force.earliest_linked(
            pairs(small_dir), 4, 85
        ).items()
    }
    assert (
        index_by_doc_id(
            result(jobs.near_duplicate_classes, "small"), "n_shingles", "component_id"
        )
        == expected
    )


def test_shard_assignment(result, small_dir):
    shards = result(jobs.shard_assignment, "small")
    texts = {doc_id: text.encode() for doc_id, text in pairs(small_dir)}
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert (
        index_by_doc_id(shards, "size", "text_crc32", "law", "grown_shard") == expected
    )
    assert set(Counter(shards["shard"].to_pylist()).values()) == {
        len(texts) // 24,
        len(texts) // 24 + 1,
    }


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 4, 2)],
)
def test_classifier_accuracy_on_held_out_labels(
    result, large_dir, job, label, n_folds, fold
):
    predictions = index_by_doc_id(result(job, "large"), "held_out", "predicted")
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        for doc_id, row in predictions.items()
    )
    confusion_counts = Counter(
        (row[label], *predictions[row["doc_id"]])
        for row in read_records(large_dir, "labels")
    )
    for value in (0, 1):
        assert (
            confusion_counts[value, True, value]
            >= 5 * confusion_counts[value, True, 1 - value]
        )


def test_language_prediction_accuracy_on_held_out_documents(result, large_dir):
    predictions = index_by_doc_id(
        result(jobs.language_predictions, "large"), "held_out", "lang_pred"
    )
    held_out = [
        row
        for row in read_records(large_dir, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    ]
    assert sum(
        predictions[row["doc_id"]] == (True, row["lang"]) for row in held_out
    ) >= 0.98 * len(held_out)


def test_each_stage_consumes_previous_stage_output(spark, result, folders, small_dir):
    packed_table = result(corpus_pipeline.run, "small")
    stage_dfs = [
        spark.read.parquet(f"{folders['out']}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_documents(spark, small_dir).dtypes for df in stage_dfs
    )
    assert all(
        count_by_columns(df, "n_chars = length(text)").keys() == {(True,)}
        for df in stage_dfs
    )
    filtered, deduplicated, trimmed, decontaminated = (
        sorted(count_by_columns(df, "doc_id", "text").elements()) for df in stage_dfs
    )

    quality_flags = index_by_doc_id(result(jobs.fertility_report, "small"), "kept")
    benchmark_items = pairs(small_dir, "benchmark")
    assert filtered == [
        doc for doc in pairs(small_dir) if quality_flags[doc[0]] == (True,)
    ]
    assert deduplicated == sorted(
        set(brute_force.earliest_linked(filtered, 5, 80).values())
    )
    retained_words = {
        doc[0]: words
        for doc, words in brute_force.deduplicate_word_ngrams(deduplicated, 20).items()
        if words
    }
    assert {doc_id: split_words(text) for doc_id, text in trimmed} == retained_words
    assert decontaminated == [
        doc
        for doc in trimmed
        if not brute_force.find_benchmark_matches(doc[1], benchmark_items, 10)[1]
    ]
    assert set(packed_table["doc_id"].to_pylist()) == dict(decontaminated).keys()
    assert (
        len(pairs(small_dir)) > len(filtered) > len(deduplicated) > len(decontaminated)
        and trimmed != deduplicated
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_output_includes_every_edge_case_row(result, job):
    report = result(job, "odd")
    rows = [row for row in report.to_pylist() if not row.get("piece")]
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    assert not any("clash" in row.values() for row in rows)
    assert all(0 <= row.get("score", 0) <= 1 for row in rows)
    ignored_columns = (
        "doc_id",
        "held_out",
        "component_id",
        "sequence_id",
        "offset",
        "shard",
        "slot",
        "curve_index",
    )
    metrics = index_by_doc_id(
        report, *(name for name in report.column_names if name not in ignored_columns)
    )
    assert metrics[900] == metrics[901]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, [900, 901, 902, 904, None, -5]),
        (corpus_pipeline.keep_one_of_each_group, [905]),
        (corpus_pipeline.cut_repeated_passages, []),
        (corpus_pipeline.decontaminate, [906]),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    result, folders, stage, dropped
):
    input_table = pq.read_table(f"{folders['odd']}/documents.parquet")
    output_table = result(stage, "odd")
    assert (output_table.schema.names, output_table.schema.types) == (
        input_table.schema.names,
        input_table.schema.types,
    )
    assert all(row in input_table.to_pylist() for row in output_table.to_pylist())
    assert Counter(input_table["doc_id"].to_pylist()) == Counter(
        output_table["doc_id"].to_pylist() + dropped
    )


def test_final_stage_packs_every_edge_case_row(result):
    packed_table = result(corpus_pipeline.pack_sequences, "odd")
    plan = result(jobs.packing_plan, "odd")
    sort_keys = [("sequence_id", "ascending"), ("offset", "ascending")]
    assert (
        packed_table.drop_columns("ids").sort_by(sort_keys).to_pylist()
        == plan.sort_by(sort_keys).to_pylist()
    )


@pytest.mark.parametrize("step", [*JOBS, *PIPELINE_STAGES])
def test_empty_input_returns_empty_result_with_expected_schema(result, step):
    empty_result = result(step, "empty")
    reference = result(step, "odd")
    assert (
        len(empty_result),
        empty_result.schema.names,
        empty_result.schema.types,
    ) == (0, reference.schema.names, reference.schema.types)
