"""A generative model that infers latent label probabilities from noisy labelling functions (LFs).

Each LF fires or abstains. Given the label, its firing probability may depend on one other LF, its
parent in the Chow-Liu dependency tree (Chow and Liu, 1968). This avoids double-counting correlated
LFs. Expectation-maximisation learns the tree and the probabilities from the count of each vote
pattern, so the cost of fitting is independent of corpus size.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

UNLABELLED = -1

# Pseudo-counts of (abstentions, firings) for labels 0 and 1. LFs are assumed better than random.
_PRIOR_VOTES = np.array([[2.0, 0.01], [1.0, 0.2]])
_MIN_MASS = 1e-6
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


def _dependency_tree(joint: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each LF's parent in the spanning tree that maximises mutual information.

    Only the `max_edges` strongest edges are kept, and only if their gain exceeds the penalty for
    two extra parameters. A root is its own parent.
    """
    totals = joint.sum(axis=(3, 4), keepdims=True)
    independent = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True) / totals
    )
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
    lfs = np.arange(len(mutual_info))
    parents = lfs.copy()
    edge_weights = np.zeros(len(lfs))
    in_tree = lfs == 0
    while not in_tree.all():
        cut_weights = np.where(~in_tree[:, None] & in_tree, mutual_info, -np.inf)
        lf, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[lf], edge_weights[lf], in_tree[lf] = (
            parent,
            mutual_info[lf, parent],
            True,
        )
    edge_weights[np.argsort(-edge_weights)[max_edges:]] = 0
    return np.where(edge_weights > np.log1p(joint[:, 0, 0].sum()), parents, lfs)


@dataclass(frozen=True)
class LabelModel:
    """Label `priors` and conditional probabilities, `chances[label, lf, parent_vote, vote]`."""

    priors: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    """For each LF, the probability that the label is 1 given that it fires."""

    @classmethod
    def fit(cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model to binary vote patterns, their labels (or `UNLABELLED`) and counts."""
        probs = np.where(labels == UNLABELLED, 0.9 * votes.any(axis=1), labels)
        # Dependency edges could explain away the agreement that identifies the label, so raise the
        # edge limit gradually and always keep three mutually independent groups of LFs.
        edge_limit = max(0, int(votes.any(axis=0).sum()) - 3)
        for max_edges in np.minimum(
            2 ** np.arange(edge_limit.bit_length() + 1), edge_limit
        ):
            for _ in range(_MAX_ITERATIONS):
                model = cls._likeliest(
                    votes, counts * np.array([1 - probs, probs]), max_edges
                )
                prev_probs = probs
                probs = np.where(labels == UNLABELLED, model.posteriors(votes), labels)
                if np.allclose(probs, prev_probs, rtol=0, atol=_TOLERANCE):
                    break
        return model

    @classmethod
    def _likeliest(cls, votes: np.ndarray, weights: np.ndarray, max_edges: int) -> Self:
        """Run the M-step: estimate the model from each row's weight under the two labels."""
        lfs = np.arange(votes.shape[1])
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * len(lfs))
        cooccurrences = np.array([(one_hot.T * weight) @ one_hot for weight in weights])
        # Weighted counts indexed by [label, first LF, second LF, first vote, second vote].
        joint = cooccurrences.reshape(2, len(lfs), 2, len(lfs), 2).transpose(
            0, 1, 3, 2, 4
        )
        marginal_counts = joint[:, 0].sum(axis=2) + _PRIOR_VOTES[:, None]
        marginal_probs = marginal_counts / marginal_counts.sum(axis=2, keepdims=True)
        parents = _dependency_tree(joint + _MIN_MASS, max_edges)
        # Smooth toward the LF's marginal probabilities, which dominate when a parent vote is rare.
        cond_counts = joint[:, parents, lfs] + marginal_probs[:, :, None]
        cond_counts[:, parents == lfs] = marginal_probs[:, parents == lfs, None]
        label_counts = weights.sum(axis=1) + 1
        cond_probs = cond_counts / cond_counts.sum(axis=3, keepdims=True)
        return cls(
            label_counts / label_counts.sum(),
            parents,
            cond_probs,
            marginal_counts[1, :, 1] / marginal_counts[:, :, 1].sum(0),
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        likelihoods = self.chances[
            :, np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        log_joint = np.log(self.priors)[:, None] + np.log(likelihoods).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))
