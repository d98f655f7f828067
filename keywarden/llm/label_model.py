"""A generative model that combines noisy, correlated voters into one probabilistic label.

Given the latent label, the voters form a dependency tree: each fires with a probability that
depends on the label and on whether its parent fired. This avoids double-counting correlated voters.
The tree links the voters with the highest conditional mutual information (Chow and Liu, 1968). The
tree and probabilities are fitted jointly by expectation maximization, which needs only the count of
each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Smoothing pseudocount, so that no outcome has zero probability.
_PRIOR_COUNT = 0.05

# Each label also gets this fraction of extra pseudo-rows in which the voters are independent.
_PRIOR_SHARE = 0.02

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """A fitted model where ``joint[y, i, a, j, b]`` is P(voter i = a, voter j = b | label y)."""

    positive_share: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def fire_rates(self) -> np.ndarray:
        """The probability that each voter fires, given label 0 and given label 1."""
        return self.joint[:, :, 1, 0].sum(axis=-1)

    def accuracies(self, signs: np.ndarray) -> np.ndarray:
        """Return each voter's precision: for label 1 if its sign is +1, otherwise for label 0."""
        negative, positive = self.fire_rates * [
            [1 - self.positive_share],
            [self.positive_share],
        ]
        return np.where(signs > 0, positive, negative) / (negative + positive)

    def correlations(self) -> np.ndarray:
        """Return the pairwise voter correlations, controlling for the label."""
        rates = self.fire_rates
        cov_by_label = self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        covariance = np.average(
            cov_by_label, 0, [1 - self.positive_share, self.positive_share]
        )
        std_devs = np.sqrt(covariance.diagonal())
        return covariance / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        voters = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, voters, votes, self.parents, parent_votes]
        parent_marginals = self.joint[
            :, self.parents, parent_votes, self.parents, parent_votes
        ]
        conditional_probs = joint_probs / np.where(
            self.parents == voters, 1, parent_marginals
        )
        negative, positive = np.log(conditional_probs).sum(axis=-1)
        prior_odds = self.positive_share / (1 - self.positive_share)
        return sigmoid(positive - negative + np.log(prior_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, signs: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit a label model to patterns of 0/1 ``votes`` that occur ``counts`` times.

    ``signs`` gives the label each voter votes for. The initial posterior scales with the
    majority-vote margin, in which correlated voters share one vote. ``known_labels`` holds the
    ground-truth label of each pattern's rows where available, and NaN elsewhere.

    Unregularized maximum likelihood would use spare branches of label 0's tree for any pattern that
    label 1's tree fits poorly. To prevent this, known labels also inform the other rows with the
    same pattern, and the independence prior scales with the data.
    """
    one_hot = (
        np.stack([1 - votes, votes], axis=-1).reshape(len(votes), 2 * len(signs)) * 1.0
    )
    margins = (votes @ (signs / _estimate_voter_redundancy(votes, counts))).clip(0)
    posterior = np.minimum(2 * margins / margins.max(initial=1), 1)
    _, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    n_positive, n_labelled = (
        np.bincount(pattern_ids, counts * mask)[pattern_ids]
        for mask in (known_labels == 1, ~np.isnan(known_labels))
    )
    for _ in range(_MAX_ITERATIONS):
        soft_labels = (n_positive + posterior) / (n_labelled + 1)
        labels = np.where(np.isnan(known_labels), soft_labels, known_labels)
        model = _fit_max_likelihood(
            one_hot, np.stack([1 - labels, labels]) * counts, signs
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-4:
            break
    return model


def _estimate_voter_redundancy(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate how many voters duplicate each voter's signal, including the voter itself."""
    centred = votes - counts @ votes / max(counts.sum(), 1)
    covariance = (centred.T * counts) @ centred + _PRIOR_COUNT * np.eye(votes.shape[1])
    return (
        covariance**2 / np.outer(covariance.diagonal(), covariance.diagonal())
    ).sum(axis=1)


def _fit_max_likelihood(
    one_hot: np.ndarray, weights: np.ndarray, signs: np.ndarray
) -> LabelModel:
    voters = np.arange(len(signs))
    # Under the prior, voters are independent and fire more often on the label they vote for.
    fire_rates = np.where([signs < 0, signs > 0], 0.5, 0.05)
    marginals = np.stack([1 - fire_rates, fire_rates], axis=-1)
    prior = np.einsum("yia,yjb->yiajb", marginals, marginals)
    prior[:, voters, :, voters, :] = np.einsum("yia,ab->iyab", marginals, np.eye(2))

    observed = np.stack([(one_hot.T * w) @ one_hot for w in weights]).reshape(
        prior.shape
    )
    pseudocounts = 4 * _PRIOR_COUNT + _PRIOR_SHARE * weights.sum(axis=1)
    totals = weights.sum(axis=1) + pseudocounts
    label_shape = (2, 1, 1, 1, 1)
    joint = (observed + pseudocounts.reshape(label_shape) * prior) / totals.reshape(
        label_shape
    )
    marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    mutual_info_terms = joint * np.log(np.where(joint > 0, joint / marginal_product, 1))
    mutual_info = np.average(mutual_info_terms.sum(axis=(2, 4)), 0, totals)
    return LabelModel(totals[1] / totals.sum(), joint, _max_spanning_tree(mutual_info))


def _max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
