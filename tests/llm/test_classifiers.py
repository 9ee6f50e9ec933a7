"""Test the three classifiers on held-out rows and check that their components converge to the optimum."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pluvion.llm.label_model import LabelModel
from pluvion.llm.language import LanguageIdentifier
from pluvion.llm.linear import SparseRows, fit_linear_svm
from pluvion.llm.quality_classifier import QualityClassifier, log_count_ratios
from pluvion.llm.samples import (
    clean_binary_labels,
    bounded_sample,
    build_sample_candidates,
)
from pluvion.llm.toxicity import ToxicityClassifier
from pluvion.operators.bounded import create_small_df
from tests.llm.corpora import documents, generate_text, count_by_columns

LABEL_SCHEMA = "doc_id long, label int"

# Synthetic syllables; languages in the same family share most of them.
NORTHERN = "en sk er og et li st de".split()
SOUTHERN = "la co te ra mi do pa se".split()
SYLLABLES = {
    "da": [*NORTHERN, "øj", "æg"],
    "sv": [*NORTHERN, "ök", "äl"],
    "nb": [*NORTHERN, "øy", "kk"],
    "es": [*SOUTHERN, "ción", "ñe"],
    "pt": [*SOUTHERN, "ção", "nh"],
    "xx": "κα το μη λο".split(),
}


def dense_to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_features = matrix.shape
    features = np.tile(np.arange(n_features), n_rows)
    return SparseRows(
        features, matrix.astype(np.float32).ravel(), np.arange(n_rows + 1) * n_features
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(120, 3))
    labels = np.where(features @ [2, -1, 0] + 0.5 + rng.normal(size=120) > 0, 1, -1)
    model = fit_linear_svm(
        dense_to_sparse_rows(features),
        labels,
        3,
        cost=0.5,
        max_epochs=2_000,
        tolerance=1e-4,
    )

    def objective(params: np.ndarray) -> float:
        losses = np.maximum(1 - labels * (features @ params[:3] + params[3]), 0)
        return params @ params / 2 + 0.5 * losses.sum()

    fitted_params = np.append(model.weights, model.bias)
    assert (
        objective(fitted_params)
        <= min(map(objective, fitted_params + rng.normal(0, 0.03, (2_000, 4)))) + 1e-3
    )


def test_log_count_ratios_compare_per_class_frequencies():
    rows = SparseRows.counted(
        [(np.array([0, 0, 1, 1]), np.array([0, 1, 1, 2]))], n_rows=2, bits=2
    )
    assert log_count_ratios(rows, np.array([1, -1]), 4) == pytest.approx(
        [np.log(2), 0, -np.log(2), 0]
    )


def test_sample_is_bounded_balanced_and_independent_of_row_order(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20), "big" if doc_id % 10 else "small")
        for doc_id in range(6_000)
    ]
    rows += [(6_000 + i, generate_text(0, 20), "small") for i in range(300)] + [
        (9_999, generate_text(1, 9_000), "huge")
    ]

    def collect_sample(input_rows: list) -> list:
        docs = create_small_df(
            spark, input_rows, "doc_id long, text string, lang string"
        )
        return sorted(
            bounded_sample(
                docs, build_sample_candidates(docs, "lang"), 80, 20_000, balanced=True
            ).collect()
        )

    sampled_rows = collect_sample(rows)
    assert sampled_rows == collect_sample(rows[::-1])
    assert len({row.text for row in sampled_rows}) == len(sampled_rows) <= 80
    assert sum(len(row.text) for row in sampled_rows) <= 20_000
    assert Counter(row.label for row in sampled_rows) == pytest.approx(
        {"big": 40, "small": 40}, abs=12
    )


def test_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert count_by_columns(
        clean_binary_labels(create_small_df(spark, rows, LABEL_SCHEMA)), "*"
    ) == {(1, 1): 1, (5, 0): 1}


def test_distinguishes_similar_languages_within_family(spark):
    languages = list(SYLLABLES) * 40
    rows = [
        (doc_id, generate_text(doc_id, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (-1, None, "da"),
        (-2, "12 + 3", "zz"),
        (-3, generate_text(0, 30, SYLLABLES["pt"]), None),
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, lang string")
    model = LanguageIdentifier.fit(docs.filter("doc_id < 120"))
    svm_counts = {
        family: len(classifier.machines)
        for family, classifier in model.languages.items()
    }
    assert (svm_counts, len(model.families.machines)) == (
        {"germanic": 3, "romance": 1, "xx": 0},
        3,
    )
    predictions = {
        row.doc_id: row for row in model.identify(docs.drop("lang")).collect()
    }
    assert [predictions[doc_id].lang_pred for doc_id in range(120, 240)] == languages[
        120:
    ]
    assert [predictions[doc_id][1:] for doc_id in (-1, -2)] == [("und", "und", 0.0)] * 2
    assert (
        predictions[-3][1:3] == ("romance", "pt") and 0.5 < predictions[-3].score <= 1
    )


def test_quality_classifier_detects_low_quality_text_with_unseen_words(spark):
    # Low-quality examples are deliberately corrupted prose.
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(text.split()[:1] * 40),
    ]
    texts = [generate_text(doc_id, 30 + doc_id % 90) for doc_id in range(400)]
    texts = [
        text if doc_id % 4 else corruptions[doc_id % 3](text)
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, enumerate(texts))
    labels = create_small_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)], LABEL_SCHEMA
    )
    scores = dict(QualityClassifier.fit(docs, labels).score(docs).collect())
    assert all(
        scores[doc_id] > 0.7 if doc_id % 4 else scores[doc_id] < 0.3
        for doc_id in range(240, 400)
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.15
    vote_rates = np.array(
        [[0.01, 0.02, 0.05, 0.01, 0.03, 0.2], [0.8, 0.6, 0.7, 0.4, 0.5, 0.5]]
    )
    votes = rng.random((len(is_toxic), 6)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.correlations[5, 6] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0] * 5 + [1] * 3, [1] * 2 + [0] * 6], bool)
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.8


def make_toxic_corpus(insults: list[str]) -> list[tuple[int, str]]:
    """Generate 500 short and two long synthetic documents, inserting three insults into every fifth one."""
    rng, rows = random.Random(0), []
    for doc_id in range(502):
        words = generate_text(doc_id, 60 if doc_id < 500 else 20_000).split()
        for insult in rng.sample(insults, 3) if doc_id % 5 == 0 else ():
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return rows


def test_weak_supervision_learns_words_unknown_to_labeling_functions(spark):
    rows = make_toxic_corpus(["idiot", "Scum,", "pathetic", "bastard", "grumbolt"])
    rows = [(doc_id, text + " grumbolt" * (doc_id % 5 == 0)) for doc_id, text in rows]
    model = ToxicityClassifier.fit(documents(spark, rows))
    scores = dict(
        model.score(
            documents(
                spark,
                [*rows, (1000, f"{generate_text(1000, 50)} grumbolt"), (1001, None)],
            )
        ).collect()
    )
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items())
    report = {row.voter: row for row in model.voter_report(spark).collect()}
    assert report["insults"].accuracy > 0.9 and report["threat"].recall < 0.05


def test_stems_mined_from_labels_match_held_out_inflections(spark):
    docs = documents(
        spark,
        make_toxic_corpus([f"zorvak{generate_text(seed, 1)}" for seed in range(400)]),
    )
    labels = create_small_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)], LABEL_SCHEMA
    )
    scores = dict(ToxicityClassifier.fit(docs, labels).score(docs).collect())
    assert all(
        (scores[doc_id] >= 0.5) == (doc_id % 5 == 0) for doc_id in range(150, 502)
    )


@pytest.mark.parametrize(
    ("insults", "is_labelled"),
    [
        (["idiot", "Scum,", "pathetic", "bastard"], False),
        (["grumbolt", "zorvak", "quibnix", "wuxhead"], True),
    ],
)
def test_near_duplicates_of_long_toxic_text_do_not_mask_other_insults(
    spark, insults, is_labelled
):
    # The long text is synthetic: random letters plus four insults that appear in no other text.
    rng = random.Random(1)
    filler = " ".join("".join(rng.choices("bcdfghjklm", k=10)) for _ in range(1_000))
    near_duplicates = [
        (doc_id, f"{filler} moron vermin ugly crap {doc_id}")
        for doc_id in range(1_000, 1_750, 5)
    ]
    rows = make_toxic_corpus(insults) + near_duplicates
    label_rows = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:150] + near_duplicates
    ]
    docs = documents(spark, rows)
    labels = create_small_df(spark, label_rows, LABEL_SCHEMA) if is_labelled else None
    scores = dict(ToxicityClassifier.fit(docs, labels).score(docs).collect())
    assert [
        doc_id for doc_id, _ in rows if (scores[doc_id] >= 0.5) != (doc_id % 5 == 0)
    ] == []


def test_builtin_lexicon_word_raises_score_even_if_seen_in_only_one_document(spark):
    # The insults are synthetic test data.
    docs = documents(
        spark,
        [
            *make_toxic_corpus(["idiot", "Scum,", "pathetic", "bastard"]),
            (1_000, "cretin"),
        ],
    )
    model = ToxicityClassifier.fit(
        docs, create_small_df(spark, [(1_000, 1)], LABEL_SCHEMA)
    )
    scores = dict(model.score(documents(spark, [(0, "cretin"), (1, None)])).collect())
    assert scores[0] > 10 * scores[1]
