"""Estimate latent label probabilities from noisy, correlated labelling functions (LFs).

The model is generative: a label is drawn, and then each LF fires with a probability that depends
on the label and on one other LF. Those dependencies form the tree that explains most of the
correlation (Chow and Liu, 1968), so redundant LFs are not counted as independent evidence.
The model is fitted to vote pattern counts with expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import sigmoid

_SMOOTHING = 0.01
_TOLERANCE, _MAX_STEPS = 1e-6, 200


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured generative model of labelling function votes.

    ``joint[y, a, b, j, k]`` is the probability of label y, vote a from LF j and vote b from LF k.
    LF ``j`` depends on LF ``parents[j]``; the root of the tree is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes, where 1 means the LF fired."""
        lf_indices = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        prior = self.joint[..., 0, 0].sum(axis=(1, 2))[:, None]
        pair_probs = self.joint[:, votes, parent_votes, lf_indices, self.parents]
        parent_probs = self.joint.sum(axis=1)[:, parent_votes, lf_indices, self.parents]
        parent_probs[:, :, lf_indices == self.parents] = prior[..., None]
        log_joint = np.log(prior) + np.log(pair_probs / parent_probs).sum(axis=2)
        return sigmoid(log_joint[1] - log_joint[0])

    def precisions(self) -> np.ndarray:
        """Return each LF's precision: the probability of label 1 given that it fires."""
        fired_probs = self.joint[:, 1, 1].diagonal(axis1=1, axis2=2)
        return fired_probs[1] / fired_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the mutual information of each LF pair, conditional on the label, in nats."""
        return _conditional_mutual_information(self.joint)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    first_guess: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns and their ``counts``, initialising labels to ``first_guess``.

    ``known_labels`` holds each pattern's true label, or NaN. Known labels are optional. Their total
    weight is at least that of all other rows, which keeps the latent label aligned with them.
    """
    is_known = ~np.isnan(known_labels)
    known_weight = max(counts[~is_known].sum() / max(counts[is_known].sum(), 1), 1)
    weights = counts * np.where(is_known, known_weight, 1)
    labels = np.where(is_known, known_labels, first_guess)
    for _ in range(_MAX_STEPS):
        model = _maximize_likelihood(votes, weights * np.stack([1 - labels, labels]))
        previous_labels = labels
        labels = np.where(is_known, known_labels, model.posterior(votes))
        if np.abs(labels - previous_labels).max(initial=0) < _TOLERANCE:
            break
    return model


def _maximize_likelihood(votes: np.ndarray, weights_by_label: np.ndarray) -> LabelModel:
    states = 1.0 - votes, 1.0 * votes
    joint = _SMOOTHING + np.array(
        [
            [[(a.T * weights) @ b for b in states] for a in states]
            for weights in weights_by_label
        ]
    )
    joint /= joint[..., 0, 0].sum()
    return LabelModel(
        joint, _maximum_spanning_tree(_conditional_mutual_information(joint))
    )


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    prior, marginal_a, marginal_b = (
        joint.sum(axis=axes, keepdims=True) for axes in ((1, 2), 2, 1)
    )
    return (joint * np.log(joint * prior / (marginal_a * marginal_b))).sum(
        axis=(0, 1, 2)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
