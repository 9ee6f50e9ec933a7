"""Two-stage language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on byte n-gram and word features. Each
pair of closely related languages therefore gets a dedicated SVM, and a text is scored only by the family-level SVMs
and those of its predicted family.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pluvion.functions.sql import with_columns, select_exprs, quoted
from pluvion.llm.corpus import Columns, get_passthrough_columns, with_doc_key, map_texts
from pluvion.llm.linear import SPARSE_ROW_SCHEMA, Hyperplane, SparseRows, fit_linear_svm
from pluvion.llm.ragged import mix64
from pluvion.llm.samples import bounded_sample, build_sample_candidates, collect_sample
from pluvion.llm.words import PUNCTUATION, Words, sliding_uint64

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

FEATURE_BITS = 16
BYTE_NGRAM_SIZES = (2, 3)
LOG_ODDS_PER_MARGIN = 4.0
BATCH_BYTES = 1 << 20

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo_aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo_polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one SVM per pair of classes, in ``itertools.combinations`` order."""

    classes: np.ndarray
    machines: list[Hyperplane]

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, classes: np.ndarray, cost: float
    ) -> OneVsOneClassifier:
        """Fit an SVM for each pair of ``classes``. Rows with other labels are ignored."""
        binary_labels = (
            (labels == positive).astype(int) - (labels == negative)
            for positive, negative in combinations(classes, 2)
        )
        return cls(
            classes,
            [
                fit_linear_svm(features, pair_labels, 1 << FEATURE_BITS, cost)
                for pair_labels in binary_labels
            ],
        )

    def predict(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its probability against all others, which also breaks ties."""
        votes, odds_against = np.zeros((2, len(self.classes), len(features)))
        for (positive, negative), svm in zip(
            combinations(range(len(self.classes)), 2), self.machines, strict=True
        ):
            margins = svm.margins(features)
            for class_index, signed_margins in (
                (positive, margins),
                (negative, -margins),
            ):
                votes[class_index] += signed_margins > 0
                odds_against[class_index] += np.exp(
                    -LOG_ODDS_PER_MARGIN * signed_margins
                )
        probabilities = 1 / (1 + odds_against)
        best_indices = (votes + probabilities).argmax(axis=0)
        return (
            self.classes[best_indices],
            probabilities[best_indices, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
        max_rows: int = 6_000,
        max_bytes: int = 24 << 20,
        cost: float = 4.0,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, using a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

        The sample is balanced across languages. Rows with a null language or no letters are excluded.
        """
        valid_docs = docs.filter(
            f"lang IS NOT NULL AND text RLIKE {quoted(LETTER_PATTERN)}"
        )
        sample = bounded_sample(
            valid_docs,
            build_sample_candidates(valid_docs, "CAST(lang AS STRING)"),
            max_rows,
            max_bytes,
            balanced=True,
        )

        def featurize_batch(batch: pa.RecordBatch) -> Columns:
            return {
                **get_passthrough_columns(batch),
                **_extract_features(batch["text"]).columns(),
            }

        table = collect_sample(
            map_texts(
                sample,
                featurize_batch,
                f"draw double, label string, {SPARSE_ROW_SCHEMA}",
                BATCH_BYTES,
            )
        )
        features = SparseRows.from_columns(table)
        languages = table["label"].to_numpy()
        families = np.array(
            [family_by_language.get(language, language) for language in languages],
            object,
        )
        classifiers_by_family = {
            family: OneVsOneClassifier.fit(
                features, languages, np.unique(languages[families == family]), cost
            )
            for family in np.unique(families)
        }
        return cls(
            OneVsOneClassifier.fit(features, families, np.unique(families), cost),
            classifiers_by_family,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``family``, ``lang_pred`` and ``score`` (0 to 1), based only on its full text.

        Null texts and texts without letters get 'und' with score 0, as do all texts if there was no training data.
        Exact ties are broken alphabetically. See ``pluvion.llm.corpus`` for other edge cases.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        texts = with_columns(
            with_doc_key(docs).select("doc_id", "text"),
            has_letter=f"text RLIKE {quoted(LETTER_PATTERN)}",
        )
        predictions = map_texts(
            texts,
            lambda batch: {
                **get_passthrough_columns(batch),
                **broadcast_model.value.predict(batch["text"]),
            },
            "doc_id long, has_letter boolean, family string, lang_pred string, score double",
            BATCH_BYTES,
        )
        label_columns = {
            name: f"IF(has_letter, {name}, {quoted(UNDETERMINED)})"
            for name in ("family", "lang_pred")
        }
        return select_exprs(
            predictions, "doc_id", **label_columns, score="IF(has_letter, score, 0D)"
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted family, language and score for each text in a batch."""
        languages = np.full(len(texts), UNDETERMINED, object)
        if not self.languages:
            return {
                "family": languages,
                "lang_pred": languages,
                "score": np.zeros(len(texts)),
            }
        features = _extract_features(texts)
        families, scores = self.families.predict(features)
        for family in np.unique(families):
            in_family = families == family
            languages[in_family], probabilities = self.languages[family].predict(
                features.take(in_family)
            )
            scores[in_family] *= probabilities
        return {"family": families, "lang_pred": languages, "score": scores}


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return the L2-normalized square roots of hashed byte n-gram and word counts."""
    words = Words.split(
        pc.binary_join_element_wise(" ", texts.fill_null(""), " ", ""),
        PUNCTUATION,
        lower=True,
    )
    byte_windows = sliding_uint64(words.data)[:-1].astype(np.uint32)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(words.text_bounds)
    )
    occurrences = [(words.texts, mix64(words.hashes) >> 64 - FEATURE_BITS)]
    for length in BYTE_NGRAM_SIZES:
        within_text = np.append(
            text_indices[length - 1 :] == text_indices[: 1 - length],
            [False] * (length - 1),
        )
        ngram_hashes = (byte_windows[within_text] & (1 << 8 * length) - 1) * np.uint32(
            0x9E3779B1
        ) >> 32 - FEATURE_BITS
        occurrences.append((text_indices[within_text], ngram_hashes))
    counts = SparseRows.counted(occurrences, len(texts), FEATURE_BITS)
    return counts.normalized(np.sqrt(counts.values))
