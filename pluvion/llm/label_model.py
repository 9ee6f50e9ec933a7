"""A generative label model for noisy, correlated labeling functions (LFs).

A latent class, toxic or clean, determines how often each LF fires. Each LF also depends on the vote of one other LF,
its parent. The parents form a maximum spanning tree over the correlations that the class does not explain, so
redundant LFs count as roughly one vote. All parameters are fitted by expectation maximization (EM).

The odds ratio between an LF and its parent is shared by both classes. With class-specific dependencies, the model
could explain away a whole category of toxic documents as correlated LF errors on clean ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pluvion.functions.arrays import logistic

# Initial toxicity probabilities for documents with zero, one, two, and three or more positive votes.
INITIAL_ESTIMATES = (0.0, 0.3, 0.7, 0.9)

# Sample weight of a labeled document relative to an unlabeled one.
LABELLED_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """A fitted model that combines LF votes into a toxicity probability.

    ``firing_rates`` has one row per class (clean, toxic) and one column per LF. ``correlations`` holds the
    within-class correlations between LFs. The root of the tree, LF 0, is its own parent with an odds ratio of 1.
    """

    prior: float
    firing_rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    odds_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        max_iter: int = 300,
    ) -> LabelModel:
        """Fit the model to vote patterns, given each pattern's document count and label (NaN if unlabeled)."""
        weights = counts * np.where(np.isnan(labels), 1, LABELLED_WEIGHT)
        posterior = np.take(INITIAL_ESTIMATES, votes.sum(axis=1), mode="clip")
        for _ in range(max_iter):
            p_toxic = np.where(np.isnan(labels), posterior, labels)
            model = cls._estimated(votes, np.array([1 - p_toxic, p_toxic]) * weights)
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < 1e-4:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that a document is toxic given that the LF fires."""
        false_positive_rate, true_positive_rate = self.firing_rates
        return (
            self.prior
            * true_positive_rate
            / (self.prior * true_positive_rate + (1 - self.prior) * false_positive_rate)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote pattern."""
        rate = self.firing_rates[:, None]
        parent_rate = self.firing_rates[:, None, self.parents]
        ratio = self.odds_ratios
        # The two marginal rates and the odds ratio determine the joint firing probability, as the root of a quadratic.
        linear_coef = 1 + (rate + parent_rate) * (ratio - 1)
        joint_rate = (
            2
            * ratio
            * rate
            * parent_rate
            / (
                linear_coef
                + np.sqrt(
                    np.abs(
                        linear_coef**2 - 4 * ratio * (ratio - 1) * rate * parent_rate
                    )
                )
            )
        )
        p_fire = np.where(
            votes[:, self.parents],
            joint_rate / parent_rate,
            (rate - joint_rate) / (1 - parent_rate),
        ).clip(1e-12, 1 - 1e-12)
        loglik_clean, loglik_toxic = np.log(np.where(votes, p_fire, 1 - p_fire)).sum(
            axis=2
        )
        return logistic(
            np.log(self.prior / (1 - self.prior)) + loglik_toxic - loglik_clean
        )

    @classmethod
    def _estimated(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Estimate the model parameters from the per-class weights of each vote pattern (the M-step)."""
        class_sizes = weights.sum(axis=1) + 1
        indicators = np.array([~votes, votes], float)
        # Smooth each class with one pseudo-document on which the LFs fire independently at their marginal rates.
        marginals = (weights.sum(axis=0) @ indicators + 0.5) / (weights.sum() + 1)
        contingency = np.array(
            [
                [
                    [(left.T * class_weights) @ right for class_weights in weights]
                    for right in indicators
                ]
                for left in indicators
            ]
        )
        contingency += (
            marginals[:, None, None, :, None] * marginals[None, :, None, None, :]
        )
        concordant = np.tensordot(
            1 / class_sizes, contingency[0, 0] * contingency[1, 1], 1
        )
        discordant = np.tensordot(
            1 / class_sizes, contingency[0, 1] * contingency[1, 0], 1
        )
        rates = (weights @ indicators[1] + marginals[1]) / class_sizes[:, None]
        deviations = np.sqrt(class_sizes @ (rates * (1 - rates)))
        correlations = (concordant - discordant) / np.outer(deviations, deviations)
        np.fill_diagonal(correlations, 1)
        parents = _maximum_spanning_tree(correlations)
        # Mantel-Haenszel estimate of the common odds ratio across classes.
        odds_ratios = (concordant / discordant)[np.arange(len(parents)), parents].clip(
            1, 1e6
        )
        odds_ratios[0] = 1
        return cls(
            class_sizes[1] / class_sizes.sum(),
            rates,
            correlations,
            parents,
            odds_ratios,
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
