"""A generative label model for weak supervision (data programming; Ratner et al. 2016).

A latent binary label generates the votes of noisy labelling functions (voters). Given the label, each voter may also
depend on one other voter. These dependencies form the maximum spanning tree of the voters' conditional mutual
information (Chow and Liu 1968), so correlated voters are not double-counted. Expectation-maximisation needs only the
frequency of each combination of votes, which Spark aggregates over the whole corpus.
"""

from dataclasses import dataclass

import numpy as np

from stayrisk.llm.linear import sigmoid

NEGATIVE, ABSTAIN, POSITIVE = -1, 0, 1

_N_ITERATIONS = 30
_MAJORITY_WEIGHT = 0.02
_PSEUDOCOUNT = 0.01
_EPSILON = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A label model with conditional vote probabilities in ``tables[voter, label, parent_vote + 1, vote + 1]``.

    ``accuracies`` holds each voter's accuracy when it does not abstain, and ``correlations`` the pairwise correlations
    between voters conditional on the label.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to rows of votes weighted by ``counts``; ``labels`` is 0, 1, or NaN for unlabelled rows.

        Dependencies alone can explain any agreement, so each iteration is regularised slightly towards the majority
        vote. This encodes the prior that voters are better than chance.
        """
        is_unlabelled = np.isnan(labels)
        majority_vote = np.sign(votes.sum(axis=1)) / 2 + 0.5
        soft_labels = np.where(is_unlabelled, majority_vote, labels)
        for _ in range(_N_ITERATIONS):
            model = cls._estimate(
                votes, np.stack([(1 - soft_labels) * counts, soft_labels * counts])
            )
            estimate = (1 - _MAJORITY_WEIGHT) * model.posterior(
                votes
            ) + _MAJORITY_WEIGHT * majority_vote
            soft_labels = np.where(is_unlabelled, estimate, labels)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each row of votes."""
        voters = np.arange(len(self.parents))
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], ABSTAIN)
        log_p_neg, log_p_pos = (
            np.log(self.tables[voters, label, parent_votes + 1, votes + 1])
            for label in (0, 1)
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + (log_p_pos - log_p_neg).sum(axis=1)
        )

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Estimate the parameters (M-step); ``weights[label, r]`` is row ``r``'s expected document count per label."""
        n_voters = votes.shape[1]
        one_hot = (
            (votes[:, :, None] == [NEGATIVE, ABSTAIN, POSITIVE])
            .reshape(-1, 3 * n_voters)
            .astype(float)
        )
        joint = np.stack(
            [one_hot.T @ (one_hot * weight[:, None]) for weight in weights]
        )
        joint = joint.reshape(2, n_voters, 3, n_voters, 3).transpose(1, 3, 0, 2, 4)
        marginal = np.einsum("vvlaa->vla", joint)

        parents = _maximum_spanning_tree(_conditional_mutual_information(joint))
        counts = np.where(
            (parents >= 0)[:, None, None, None],
            joint[parents, np.arange(n_voters)],
            marginal[:, :, None],
        )
        # Pseudocounts follow the vote distribution pooled over both labels, so an unseen vote is only weak evidence.
        smoothed = counts + _PSEUDOCOUNT * _normalize_counts(
            counts.sum(axis=1, keepdims=True) + _EPSILON
        )

        n_correct = marginal[:, 0, 0] + marginal[:, 1, 2]
        n_incorrect = marginal[:, 1, 0] + marginal[:, 0, 2]
        prior = (weights[1].sum() + 0.1) / (weights.sum() + 1)
        accuracies = (n_correct + 0.5) / (n_correct + n_incorrect + 1)
        return cls(
            prior,
            parents,
            _normalize_counts(smoothed),
            accuracies,
            _correlations(votes, weights),
        )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute pairwise mutual information given the label from counts ``[voter, other, label, vote, other_vote]``."""
    joint = joint + _EPSILON
    expected = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    return (joint * np.log(joint / expected)).sum(axis=(2, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree, or -1 for the root (the first voter)."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    residuals = [
        votes - weight @ votes / (weight.sum() + _EPSILON) for weight in weights
    ]
    covariance = sum(
        residual.T @ (residual * weight[:, None])
        for residual, weight in zip(residuals, weights)
    )
    std_devs = np.sqrt(np.diag(covariance) + _EPSILON)
    return covariance / np.outer(std_devs, std_devs)
