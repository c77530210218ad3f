"""Linear support vector machines and one-vs-one multiclass classification."""

from itertools import combinations
from typing import NamedTuple

import numpy as np


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, tolerance: float = 0.01
) -> np.ndarray:
    """Fit linear SVM weights by dual coordinate descent (Hsieh et al., 2008).

    Uses the squared hinge loss with no intercept. Labels must be +1 or -1.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    dual_coefs = np.zeros(len(features))
    hessian_diag = np.einsum("ij,ij->i", features, features) + 0.5 / cost
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(features)):
            gradient = (
                labels[i] * (features[i] @ weights) - 1 + 0.5 * dual_coefs[i] / cost
            )
            if gradient < 0 or dual_coefs[i] > 0:
                delta = max(-gradient / hessian_diag[i], -dual_coefs[i])
                dual_coefs[i] += delta
                weights += float(delta * labels[i]) * features[i]
                max_gradient = max(max_gradient, abs(gradient))
    return weights


class OneVsOneClassifier(NamedTuple):
    """One binary SVM per pair of classes, in `combinations` order. A positive margin is a vote for the first class."""

    entrants: tuple[str, ...]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and that class's minimum pairwise margin.

        The class with the most votes is chosen. Ties are broken by largest minimum margin, then by `entrants` order.
        """
        votes = np.zeros((len(self.entrants), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for (pos_class, neg_class), margins in zip(
            combinations(range(len(votes)), 2), self.machines @ features.T
        ):
            for class_idx, class_margins in (
                (pos_class, margins),
                (neg_class, -margins),
            ):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        predictions = np.where(votes == votes.max(axis=0), min_margins, -np.inf).argmax(
            axis=0
        )
        return predictions, min_margins[predictions, np.arange(len(features))]
