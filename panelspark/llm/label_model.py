"""Generative label model for labelling functions (LFs) with unknown accuracies and correlations.

Given the latent label, each LF depends on at most one other. The dependencies form the tree that
maximises conditional mutual information (Chow and Liu, 1968), so correlated LFs are not double
counted. Expectation maximisation fits the tree and the probabilities using only the counts of
distinct vote patterns, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.25
_MOST_STEPS, _TOLERANCE = 200, 1e-7


def _estimate_joint_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the joint vote distribution of each pair of LFs, conditional on each label."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([~votes, votes], axis=2).reshape(-1, 2 * num_lfs).astype(float)
    counts = np.stack(
        [one_hot.T @ (one_hot * label_weights[:, None]) for label_weights in weights]
    )
    counts = (
        counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
        + _PSEUDO_COUNT
    )
    return counts / counts.sum(axis=(3, 4), keepdims=True)


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent of each node in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), np.int64)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Binary label model with tree-structured dependencies between LFs.

    ``prior`` holds the probabilities of labels 0 and 1, ``joint`` the pairwise vote probabilities
    given each label, and ``parents`` each LF's parent in the dependency tree.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        prior = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        joint = _estimate_joint_probabilities(votes, weights)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.tensordot(
            prior, (joint * np.log(joint / marginal_product)).sum(axis=(3, 4)), 1
        )
        return cls(prior, joint, _build_max_spanning_tree(mutual_info))

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote patterns, their counts and their labels (NaN where unknown).

        All labels may be unknown. Known labels keep the latent label from drifting towards some
        other property on which the LFs agree.
        """
        is_unlabelled = np.isnan(labels)
        probs = np.where(is_unlabelled, 1 - 0.5 ** votes.sum(axis=1), labels)
        for _ in range(_MOST_STEPS):
            model = cls._estimate(votes, np.stack([1 - probs, probs]) * counts)
            prev_probs = probs
            probs = np.where(is_unlabelled, model.posterior(votes), labels)
            if np.abs(probs - prev_probs) @ counts <= _TOLERANCE * counts.sum():
                break
        return model

    @property
    def vote_rates(self) -> np.ndarray:
        """The probability that each LF votes, conditional on each label."""
        return self.joint[:, :, :, 1].sum(axis=3)[:, :, 0]

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it votes."""
        return self.prior[1] * self.vote_rates[1] / (self.prior @ self.vote_rates)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the label."""
        rates = self.vote_rates
        covariances = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        std_devs = np.sqrt(self.prior @ (rates * (1 - rates)))
        return np.tensordot(self.prior, covariances, 1) / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        votes = votes.astype(np.int64)
        conditional_probs = self.joint / self.joint.sum(axis=3, keepdims=True)
        lf_indices = np.arange(votes.shape[1])
        likelihoods = conditional_probs[
            :, lf_indices, self.parents, votes, votes[:, self.parents]
        ]
        likelihoods[:, :, 0] = self.joint[:, 0, 0].sum(axis=2)[:, votes[:, 0]]
        log_joint = np.log(self.prior)[:, None] + np.log(likelihoods).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))
