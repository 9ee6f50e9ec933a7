"""A toxicity classifier trained with weak supervision.

The labeling functions in ``pluvion.llm.voters`` vote on every document. ``pluvion.llm.label_model`` uses the vote
pattern frequencies to estimate their accuracies and correlations, and from those the probability that a document
is toxic. These soft labels train a linear classifier on word and stem features. The classifier does not need the
labeling functions at inference time, and generalizes to terms that only co-occur with their matches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pluvion.functions.arrays import logistic
from pluvion.functions.sql import aggregate
from pluvion.llm.corpus import (
    Columns,
    get_passthrough_columns,
    checkpoint_for_join,
    with_doc_key,
    map_texts,
)
from pluvion.llm.label_model import LabelModel
from pluvion.llm.linear import Hyperplane, fit_sparse_logistic
from pluvion.llm.samples import (
    clean_binary_labels,
    bounded_sample,
    build_sample_candidates,
)
from pluvion.llm.voters import (
    LEXICONS,
    PATTERNS,
    DiscriminativeTerms,
    TermList,
    LabelingFunctions,
    hash_word_terms,
)
from pluvion.operators.bounded import create_small_df
from pluvion.session import materialize

MAX_LABELING_FUNCTIONS = 62
MAX_VOTE_PATTERNS = 200_000


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier, with the labeling functions and label model that produced its training labels."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: TermList
    classifier: Hyperplane

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        max_rows: int = 20_000,
        max_bytes: int = 48 << 20,
    ) -> ToxicityClassifier:
        """Train on a corpus. ``lexicons`` maps names to strings of words, and ``patterns`` maps names to RE2 patterns.

        ``labels`` is optional and has the columns ``doc_id`` and ``label`` (1 for toxic); nulls and IDs with
        conflicting labels are dropped. The labels are used to mine more lexicons and as observed values in the label
        model, which is fitted on the votes of all documents. Lexicon mining and classifier training each use a sample
        of at most ``max_rows`` texts and ``max_bytes`` bytes. If no labeling function ever fires, all texts get the
        same score.
        """
        labels = (
            create_small_df(docs.sparkSession, [], "doc_id long, label int")
            if labels is None
            else labels
        )
        labels = checkpoint_for_join(clean_binary_labels(labels))
        candidates = materialize(
            build_sample_candidates(docs).drop("label").join(labels, "doc_id", "left")
        )
        labeled_sample = materialize(
            bounded_sample(
                docs, candidates.filter("label IS NOT NULL"), max_rows, max_bytes
            )
        )
        seed_lexicons = {
            name: hash_word_terms(words) for name, words in lexicons.items()
        }
        labeling_functions = LabelingFunctions.of(
            seed_lexicons | DiscriminativeTerms.of(labeled_sample).lexicons(), patterns
        )
        if not 1 <= len(labeling_functions.names) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"Expected 1 to {MAX_LABELING_FUNCTIONS} voters, mined ones included"
            )
        label_model = _fit_label_model(docs, labels, labeling_functions)

        def assign_weak_labels(batch: pa.RecordBatch) -> Columns:
            probabilities = label_model.posterior(
                labeling_functions.unpacked(labeling_functions.vote(batch["text"]))
            )
            return {
                "text": batch["text"],
                "draw": batch["draw"],
                "label": pc.coalesce(batch["label"], probabilities),
            }

        sample = bounded_sample(docs, candidates, max_rows, max_bytes)
        sample = materialize(
            map_texts(
                sample, assign_weak_labels, "text string, draw double, label double"
            )
        )
        training_data = DiscriminativeTerms.of(sample, seed_lexicons.values())
        model = fit_sparse_logistic(
            training_data.rows, training_data.labels, len(training_data.terms)
        )
        is_positive = model.weights > 0
        terms = TermList(training_data.terms.terms[is_positive])
        classifier = Hyperplane(model.weights[is_positive], model.bias)
        return cls(labeling_functions, label_model, terms, classifier)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that the text as a whole is toxic.

        A text with no words gets the lowest score. See ``pluvion.llm.corpus`` for other edge cases.
        """
        terms, classifier = self.terms, self.classifier

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                **get_passthrough_columns(batch),
                "score": logistic(classifier.margins(terms.find_in(batch["text"]))),
            }

        return map_texts(
            with_doc_key(docs).select("doc_id", "text"),
            score_batch,
            "doc_id long, score double",
        )

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Report each labeling function's estimated accuracy and recall, the parent it depends on, and their correlation."""
        model, names = self.label_model, self.voters.names
        parents = [names[parent] for parent in model.parents]
        correlations = model.correlations[range(len(names)), model.parents]
        records = zip(
            names,
            model.accuracies,
            model.firing_rates[1],
            parents,
            correlations,
            strict=True,
        )
        schema = "voter string, accuracy double, recall double, parent string, correlation double"
        return create_small_df(spark, records, schema)


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    votes = map_texts(
        with_doc_key(docs).select("doc_id", "text"),
        lambda batch: {
            **get_passthrough_columns(batch),
            "ballot": labeling_functions.vote(batch["text"]),
        },
        "doc_id long, ballot long",
    )
    votes_with_labels = votes.join(labels, "doc_id", "left")
    counts = aggregate(votes_with_labels, ["ballot", "label"], n="count(*)")
    patterns = counts.orderBy("ballot", "label").limit(MAX_VOTE_PATTERNS + 1).toArrow()
    if len(patterns) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The voters make more than {MAX_VOTE_PATTERNS} patterns of votes; merge some of them"
        )
    observed_labels = patterns["label"].cast(pa.float64()).to_numpy()
    return LabelModel.fit(
        labeling_functions.unpacked(patterns["ballot"].to_numpy()),
        patterns["n"].to_numpy(),
        observed_labels,
    )
