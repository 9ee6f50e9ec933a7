"""A text quality classifier: a linear SVM on binary n-gram features with naive Bayes weights (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is scaled by its log-count ratio between
good and bad texts, which gives the SVM a prior on which features are discriminative. Word n-grams are combined
with word shape n-grams so that the model recognises low-quality patterns in out-of-vocabulary words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvion.functions.arrays import logistic
from pluvion.llm.corpus import Columns, get_passthrough_columns, with_doc_key, map_texts
from pluvion.llm.linear import Hyperplane, SparseRows, fit_linear_svm, fit_sigmoid
from pluvion.llm.ragged import changes, hash_ngrams, concat_ranges, mix64
from pluvion.llm.samples import bounded_sample, collect_sample, labelled
from pluvion.llm.words import Words

FEATURE_BITS = 20
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4)
CALIBRATION_FOLDS = 3
BATCH_BYTES = 2 << 20

# Word shapes map A-Z to 'A', a-z and non-ASCII bytes to 'a', and digits to '0'. Other bytes are unchanged.
CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM: the feature log-count ratios, the SVM, and a linear calibration from margins to log-odds."""

    ratios: np.ndarray
    machine: Hyperplane
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_bytes: int = 24 << 20,
        cost: float = 4.0,
    ) -> QualityClassifier:
        """Train on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

        ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad. Nulls and IDs with conflicting labels are
        dropped. Scores are calibrated on out-of-fold margins. With no labels every score is 0.5, and with a single
        class the scores are close to that class's label.
        """

        def featurize_batch(batch: pa.RecordBatch) -> Columns:
            return {
                **get_passthrough_columns(batch),
                **_extract_binary_features(batch["text"]).columns(),
            }

        sample = bounded_sample(docs, labelled(docs, labels), max_rows, max_bytes)
        table = collect_sample(
            map_texts(
                sample,
                featurize_batch,
                "draw double, label int, features array<int>",
                BATCH_BYTES,
            )
        )
        rows = SparseRows.from_columns(table)
        signed_labels = 2 * table["label"].to_numpy() - 1
        folds = np.arange(len(rows)) % CALIBRATION_FOLDS
        margins = np.zeros(len(rows))
        for fold in range(CALIBRATION_FOLDS):
            held_out = folds == fold
            margins[held_out] = cls(
                *_fit_nbsvm(rows, signed_labels * ~held_out, cost)
            ).margins(rows.take(held_out))
        return cls(
            *_fit_nbsvm(rows, signed_labels, cost),
            *fit_sigmoid(margins, signed_labels > 0),
        )

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the SVM margin for each row of binary features."""
        return self.machine.margins(rows.normalized(self.ratios[rows.features]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is good.

        A text without words is scored on the bias term alone. See ``pluvion.llm.corpus`` for other edge cases.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            model = model_bc.value
            margins = model.margins(_extract_binary_features(batch["text"]))
            return {
                **get_passthrough_columns(batch),
                "score": logistic(model.slope * margins + model.intercept),
            }

        return map_texts(
            with_doc_key(docs).select("doc_id", "text"),
            score_batch,
            "doc_id long, score double",
            BATCH_BYTES,
        )


def log_count_ratios(
    rows: SparseRows, signed_labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive rows to that in negative rows.

    Smoothing adds two pseudo-rows, split in proportion to the class sizes, so an unseen feature gets 0.
    """
    entry_labels = np.repeat(signed_labels.astype(np.int8), np.diff(rows.bounds))
    n_rows = np.count_nonzero(signed_labels) + 2
    positive_freq, negative_freq = (
        np.bincount(rows.features[entry_labels == label], minlength=n_features)
        / (np.sum(signed_labels == label) + 1)
        + 2 / n_rows
        for label in (1, -1)
    )
    return np.log(positive_freq / negative_freq).astype(np.float32)


def _fit_nbsvm(
    rows: SparseRows, signed_labels: np.ndarray, cost: float
) -> tuple[np.ndarray, Hyperplane]:
    ratios = log_count_ratios(rows, signed_labels, 1 << FEATURE_BITS)
    return ratios, fit_linear_svm(
        rows.normalized(ratios[rows.features]), signed_labels, len(ratios), cost
    )


def _extract_binary_features(texts: pa.Array) -> SparseRows:
    words = Words.split(texts)
    occurrences = []
    for tokens, ngram_sizes in (
        (mix64(words.hashes), WORD_NGRAM_SIZES),
        (_hash_word_shapes(words), SHAPE_NGRAM_SIZES),
    ):
        for n in ngram_sizes:
            starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - n + 1, 0)
            )
            occurrences.append(
                (
                    words.texts[starts],
                    hash_ngrams(tokens, n)[starts] >> 64 - FEATURE_BITS,
                )
            )
    return SparseRows.counted(occurrences, len(texts), FEATURE_BITS)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the character classes of each word's first byte and last two bytes, and whether it repeats the previous word."""
    char_classes = np.frombuffer(words.data.translate(CHAR_CLASS_TABLE), np.uint8)
    shapes = changes(words.hashes, words.texts).astype(np.uint64)
    for byte_offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[byte_offsets]
    return mix64(shapes)
