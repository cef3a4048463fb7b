"""A generative model of labeling function votes given a mostly unobserved label (Ratner et al., NIPS 2016).

Labeling functions (LFs) that share keywords or logic make correlated errors, so treating them as
independent would overweight their votes. Here each LF depends on the label and on one other LF. The
dependency tree links the LFs with the highest mutual information conditional on the label (Chow and Liu,
1968). Expectation maximization fits the tree and its probabilities jointly.
"""

from dataclasses import dataclass

import numpy as np

_PRIOR_VOTES = 0.01
# Upweight the few labelled rows so the many inferred labels cannot reinforce each other and override them.
_WEIGHT_IF_LABELLED = 10
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """A label model with tree-structured dependencies between labeling functions.

    `joint[label, i, j, a, b]` is the weighted count of documents where LF `i` outputs `a` and LF `j`
    outputs `b`. LF `i` depends on `parents[i]`; the root of the tree is its own parent.
    """

    says_toxic: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        says_toxic: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of `votes` weighted by `counts`. `labels` are 0, 1, or NaN if unlabelled."""
        is_unlabelled = np.isnan(labels)
        counts = counts * np.where(is_unlabelled, 1, _WEIGHT_IF_LABELLED)
        p_toxic = np.where(
            is_unlabelled, votes @ np.where(says_toxic, 1, -1) > 0, labels
        )
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * len(says_toxic))
            .astype(float)
        )
        shape = (len(says_toxic), 2) * 2
        best_log_likelihood = -np.inf
        while True:
            tables = [
                ((one_hot.T * counts * p_label) @ one_hot).reshape(shape)
                for p_label in (1 - p_toxic, p_toxic)
            ]
            joint = np.stack(tables).transpose(0, 1, 3, 2, 4) + _PRIOR_VOTES
            model = cls(says_toxic, joint, _dependency_tree(joint))
            log_clean, log_toxic = model._log_likelihoods(votes)
            log_norm = np.logaddexp(log_clean, log_toxic)
            log_likelihood = counts @ np.where(
                is_unlabelled, log_norm, np.where(labels == 1, log_toxic, log_clean)
            )
            if (
                log_likelihood - best_log_likelihood
                <= _CONVERGENCE_TOLERANCE * counts.sum()
            ):
                return model
            p_toxic, best_log_likelihood = (
                np.where(is_unlabelled, np.exp(log_toxic - log_norm), labels),
                log_likelihood,
            )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of votes."""
        log_clean, log_toxic = self._log_likelihoods(votes)
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeling function when it does not abstain."""
        clean_counts, toxic_counts = self.joint[..., 1, 1].diagonal(axis1=1, axis2=2)
        return np.where(self.says_toxic, toxic_counts, clean_counts) / (
            clean_counts + toxic_counts
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between labeling functions, conditional on the label."""
        covariance = (self.joint - _product_of_marginals(self.joint))[..., 1, 1].sum(
            axis=0
        )
        stddev = np.sqrt(np.maximum(covariance.diagonal(), _PRIOR_VOTES))
        return covariance / np.outer(stddev, stddev)

    def _log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        lf_idx = np.arange(len(self.parents))
        outcomes = votes.astype(int)
        tables = self.joint[:, lf_idx, self.parents]
        is_root = self.parents == lf_idx
        tables[:, is_root] = tables[:, is_root].sum(axis=3, keepdims=True)
        log_conditionals = np.log(tables / tables.sum(axis=2, keepdims=True))
        label_counts = self.joint[:, 0, 0].sum(axis=(1, 2))
        log_likelihoods = log_conditionals[
            :, lf_idx, outcomes, outcomes[:, self.parents]
        ].sum(axis=2)
        return np.log(label_counts / label_counts.sum())[:, None] + log_likelihoods


def _product_of_marginals(joint: np.ndarray) -> np.ndarray:
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    return marginal_i * marginal_j / joint.sum(axis=(3, 4), keepdims=True)


def _dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Build the maximum spanning tree over the LFs' conditional mutual information with Prim's algorithm."""
    mutual_info = (joint * np.log(joint / _product_of_marginals(joint))).sum(
        axis=(0, 3, 4)
    )
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(~in_tree, in_tree), mutual_info, -np.inf)
        child, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
