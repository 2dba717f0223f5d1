"""A generative label model that estimates each row's probability of being positive from noisy votes.

Each labelling function (LF) fires or abstains. Given the true label, an LF depends on at most one
other, along the tree that best explains their correlation (Friedman, Geiger and Goldszmidt, 1997).
This avoids double-counting redundant LFs. Expectation-maximisation fits the tree and its
probabilities to the count of each vote pattern; known labels stay fixed.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

UNKNOWN = -1

_ITERATIONS = 50

# Prior pseudo-counts for every LF, indexed by label and vote (abstain, fire).
_PRIOR_COUNTS = np.array([[0.999, 0.001], [0.7, 0.3]])


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model. `tables` holds P(vote) by LF, label, parent vote and vote.

    An LF that is its own parent is a root. `accuracies` holds each LF's precision (the positive
    rate where it fires), and `correlations` holds the within-class correlations of the votes.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Self:
        """Fit to rows of 0/1 `votes`, each with a label (or `UNKNOWN`) and an occurrence count."""
        posteriors = 1 - 0.4 ** votes.sum(axis=1)
        # While the posteriors are inaccurate, all LFs look dependent. Anneal the threshold so that
        # early iterations only accept strong dependencies.
        for threshold in np.linspace(0.5, 0, _ITERATIONS) ** 2:
            soft_labels = np.where(labels == UNKNOWN, posteriors, labels)
            model = cls._most_likely(
                votes, np.stack([1 - soft_labels, soft_labels]) * counts, threshold
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        lf_ids = np.arange(votes.shape[1])
        parent_votes = votes[:, self.parents] * (self.parents != lf_ids)
        log_ratio = np.log(self.tables[:, 1] / self.tables[:, 0])[
            lf_ids, parent_votes, votes
        ].sum(axis=1)
        return 1 / (1 + np.exp(-log_ratio) * (1 - self.prior) / self.prior)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, threshold: float
    ) -> Self:
        one_hot = np.stack([1 - votes, votes], axis=-1)
        # Expected counts, indexed by LF pair, label and the pair's two votes.
        joint = np.einsum("yn,nia,njb->ijyab", weights, one_hot, one_hot, optimize=True)
        lf_ids = np.arange(votes.shape[1])
        totals = weights.sum(axis=1)
        gains = _compute_dependency_gains(joint)
        gains[gains < threshold * np.minimum.outer(np.diag(gains), np.diag(gains))] = 0
        parents = _maximum_spanning_forest(gains, least=np.log(totals.sum() + 2))
        counts = joint[parents, lf_ids]
        counts[parents == lf_ids] = counts[parents == lf_ids].sum(axis=2, keepdims=True)
        counts = counts + _PRIOR_COUNTS[:, None]

        fire_counts = weights @ votes
        fire_rates = fire_counts / np.maximum(totals, 1e-9)[:, None]
        scatter = joint[..., 1, 1].sum(axis=2) - fire_counts.T @ fire_rates
        scale = np.sqrt(np.maximum(np.diag(scatter), 1e-9))
        return cls(
            prior=(totals[1] + 1) / (totals.sum() + 2),
            parents=parents,
            tables=counts / counts.sum(axis=3, keepdims=True),
            accuracies=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
            correlations=scatter / np.outer(scale, scale),
        )


def _compute_dependency_gains(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from adding a dependency between each pair of LFs."""
    counts = joint + 1e-12
    marginal_i = counts.sum(axis=4, keepdims=True)
    marginal_j = counts.sum(axis=3, keepdims=True)
    independent = marginal_i * marginal_j / counts.sum(axis=(3, 4), keepdims=True)
    return (counts * np.log(counts / independent)).sum(axis=(2, 3, 4))


def _maximum_spanning_forest(gains: np.ndarray, least: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges with gain above `least`."""
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), least)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
