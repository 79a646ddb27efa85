"""Generative label model for weak supervision with a latent document class (Ratner et al., 2016).

Given the class, each labeling function (LF) depends on at most one other. The dependencies form a
maximum spanning forest over the conditional mutual information (Chow and Liu, 1968) of LFs with a
significant positive correlation, which avoids double-counting correlated LFs. Expectation
maximisation fits the forest and its probability tables to the counts of distinct vote patterns.
"""

import numpy as np

_PRIOR_COUNT = 0.25
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-6


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each vertex's parent in a maximum spanning forest of positive edges; roots map to themselves."""
    parent = np.arange(len(weights))
    best_weight = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        vertex = np.where(unvisited, best_weight, -1).argmax()
        unvisited[vertex] = False
        improved = unvisited & (weights[vertex] > best_weight)
        parent[improved], best_weight[improved] = vertex, weights[vertex, improved]
    return parent


class LabelModel:
    """Label model fitted to a binary ``votes`` matrix with one row per pattern and one column per LF.

    ``counts`` is the number of documents with each pattern. ``labels`` holds the class where it is
    known and NaN elsewhere. If no labels are known, ``initial_probs`` determines which class is positive.
    """

    def __init__(
        self,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> None:
        probs = np.where(np.isnan(labels), initial_probs, labels)
        for _ in range(_MAX_ITERATIONS):
            self._estimate(votes, counts * np.stack([1 - probs, probs]))
            prev_probs = probs
            probs = np.where(np.isnan(labels), self.posterior(votes), labels)
            if (
                counts @ np.abs(probs - prev_probs)
                <= _CONVERGENCE_TOLERANCE * counts.sum()
            ):
                break

    def _estimate(self, votes: np.ndarray, weights: np.ndarray) -> None:
        """Estimate the joint table ``[class, LF, vote, other LF, other vote]`` and the dependency forest."""
        num_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
        self.class_shares = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        # Scale pseudocounts by the class priors so that an LF that never fires is uninformative.
        joint_counts = (
            one_hot.T * weights[:, None]
        ) @ one_hot + _PRIOR_COUNT * self.class_shares[:, None, None]
        joint_counts = joint_counts.reshape(2, num_lfs, 2, num_lfs, 2)
        self._joint = joint_counts / joint_counts.sum(axis=(2, 4), keepdims=True)
        self._single = self._joint[:, :, :, 0].sum(axis=3)
        marginal_product = (
            self._single[:, :, :, None, None] * self._single[:, None, None]
        )
        mutual_info = (self._joint * np.log(self._joint / marginal_product)).sum(
            axis=(2, 4)
        )
        # An edge's log-likelihood gain must exceed its Bayesian information criterion (BIC) penalty.
        gain = np.tensordot(weights.sum(axis=1), mutual_info, 1) - np.log1p(
            weights.sum()
        )
        self.parents = _maximum_spanning_forest(
            np.where(self.correlations() > 0, gain, 0)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of ``votes``."""
        lf_indices = np.arange(votes.shape[1])
        parent_votes = votes[:, self.parents]
        conditional_probs = self._joint[
            :, lf_indices, votes, self.parents, parent_votes
        ]
        conditional_probs /= self._single[:, self.parents, parent_votes]
        likelihoods = np.where(
            self.parents == lf_indices,
            self._single[:, lf_indices, votes],
            conditional_probs,
        )
        log_joint = np.log(self.class_shares)[:, None] + np.log(likelihoods).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def fire_rates(self) -> np.ndarray:
        """Return the probability that each LF fires given the class, indexed by ``[class, LF]``."""
        return self._single[:, :, 1]

    def accuracies(self) -> np.ndarray:
        """Return, for each LF, the probability that a document is positive given that the LF fires."""
        joint_fire_probs = self.class_shares[:, None] * self.fire_rates()
        return joint_fire_probs[1] / joint_fire_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the ``[LF, LF]`` matrix of vote correlations after controlling for the class."""
        rates = self.fire_rates()
        covariance = np.tensordot(
            self.class_shares,
            self._joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None],
            1,
        )
        stddevs = np.sqrt(self.class_shares @ (rates * (1 - rates)))
        return np.where(
            np.eye(len(stddevs), dtype=bool),
            1.0,
            covariance / np.outer(stddevs, stddevs),
        )
