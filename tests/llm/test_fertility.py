"""Test the quality filter's word counts, token metrics and per-language thresholds."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import sentencepiece

from pluvion.llm.fertility import (
    COUNT_COLUMNS,
    DEFAULT_VOCABULARIES,
    TOKEN_METRICS,
    evaluate_quality,
    compute_text_metrics,
)
from pluvion.llm.vocabularies import vocabulary_path
from pluvion.operators.bounded import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    count_by_columns,
    split_words,
)

GREEK_SYLLABLES = "κα το μη λο πε ρι σου να δε".split()
CONSONANT_CLUSTERS = "zq xk vj qx kz wq jx zv qk".split()


def test_counts_match_brute_force(spark):
    texts = [
        "a b\n\na b\n \n \na b \na b",
        "#1 <b> 100% & $5 | *",
        "x x x x",
        "p q r s p q r",
        "one\r\none\r\none",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    expected = Counter(
        (doc_id, *brute_force.compute_word_stats(text)) for doc_id, text in rows
    )
    assert (
        count_by_columns(
            compute_text_metrics(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_token_metrics_match_full_text_tokenization(spark):
    path = vocabulary_path(DEFAULT_VOCABULARIES[0])
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        generate_text(1, 400),
        generate_text(2, 20, GREEK_SYLLABLES),
        "ሰላም ለዓለም ok",
        "123",
    ]
    metric_rows = (
        compute_text_metrics(documents(spark, enumerate(texts)), [path])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.script for row in metric_rows] == [
        "Latin",
        "Greek",
        "Ethiopic",
        "Other",
    ]
    for text, row in zip(texts, metric_rows, strict=True):
        token_ids = tokenizer.encode(text)
        entropy = -sum(
            n / len(token_ids) * math.log2(n / len(token_ids))
            for n in Counter(token_ids).values()
        )
        expected = [
            len("".join(split_words(text))) / len(token_ids),
            sum(map(tokenizer.is_byte, token_ids)) / len(token_ids),
            entropy / math.log2(min(len(token_ids), 256)),
        ]
        assert [row[name] for name in TOKEN_METRICS] == pytest.approx(expected)


def test_per_language_thresholds_reject_low_quality_text_and_keep_prose(spark):
    clean_rows = [
        *((generate_text(seed, 150 + seed), "en") for seed in range(40)),
        *((generate_text(seed, 200, GREEK_SYLLABLES), "el") for seed in range(12)),
        *((generate_text(seed, 200, CONSONANT_CLUSTERS), "xx") for seed in range(10)),
        (generate_text(50, 200), None),
        (generate_text(51, 200), "rare"),
        (generate_text(52, 200, ["ሰ", "ላም", "ለ", "ዓ", "ኢ", "ትዮ"]), "am"),
    ]
    # Deliberately corrupted texts, keyed by expected rejection reason.
    rng = random.Random(0)
    corrupted_texts = {
        "too_short": generate_text(60, 49),
        "repetitive": generate_text(61, 20) + " click here now" * 20,
        "byte_fallback": generate_text(62, 200).replace("e", "\U0001f9ff"),
        "short_tokens": generate_text(63, 200, CONSONANT_CLUSTERS),
        "low_entropy": " ".join(
            "".join(rng.choices(["the", "ing", "or"], k=4)) for _ in range(200)
        ),
    }
    duplicates = [(corrupted_texts["short_tokens"], "en")] * 100
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [
                *clean_rows,
                *((text, "en") for text in corrupted_texts.values()),
                *duplicates,
            ]
        )
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, lang string")
    evaluated_rows = evaluate_quality(docs).orderBy("doc_id").collect()
    assert [row.kept for row in evaluated_rows] == [
        doc_id < len(clean_rows) for doc_id, *_ in rows
    ]
    for reason, row in zip(corrupted_texts, evaluated_rows[len(clean_rows) :]):
        assert reason in row.reason
        assert row.base_failed == (reason in ("too_short", "repetitive"))
