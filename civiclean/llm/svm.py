"""One-versus-one linear support vector machines.

Each is trained by dual coordinate descent on the squared hinge loss; see Hsieh et al., "A Dual Coordinate Descent
Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The SVM C parameter: the cost of margin violations relative to L2 regularization.
PENALTY = 10.0
# Training stops when no example's projected gradient exceeds this magnitude.
TOLERANCE = 0.05
# Slope of the sigmoid that maps a margin to a confidence; a point on the margin gets 0.98.
CONFIDENCE_SLOPE = 4.0


def fit_binary_svm(
    features: np.ndarray, positive_rows: np.ndarray, negative_rows: np.ndarray
) -> np.ndarray:
    """Fit the maximum-margin weights that separate two sets of rows of ``features``."""
    rows = np.concatenate([positive_rows, negative_rows])
    labels = [1.0] * len(positive_rows) + [-1.0] * len(negative_rows)
    ridge = 1 / (2 * PENALTY)
    hessian_diag = [float(features[row] @ features[row]) + ridge for row in rows]
    weights = np.zeros(features.shape[1], features.dtype)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > TOLERANCE:
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            example = features[rows[i]]
            gradient = labels[i] * float(weights @ example) - 1 + ridge * duals[i]
            if duals[i] > 0 or gradient < 0:
                step = max(-gradient / hessian_diag[i], -duals[i])
                duals[i] += step
                weights += step * labels[i] * example
                max_gradient = max(max_gradient, abs(gradient))
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per class pair. Predicts the class with the most votes, breaking ties by best minimum margin."""

    classes: int
    # One column per pair, in the order of itertools.combinations.
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, rows_by_class: Sequence[np.ndarray]
    ) -> OneVsOneClassifier:
        pair_weights = [
            fit_binary_svm(features, *pair) for pair in combinations(rows_by_class, 2)
        ]
        return cls(
            len(rows_by_class),
            np.array(pair_weights, np.float64).reshape(-1, features.shape[1]).T,
        )

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence based on that class's minimum pairwise margin."""
        votes = np.zeros((self.classes, len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for (class_a, class_b), margins in zip(
            combinations(range(self.classes), 2), (features @ self.weights).T
        ):
            for class_idx, margin in ((class_a, margins), (class_b, -margins)):
                votes[class_idx] += margin > 0
                min_margins[class_idx] = np.minimum(min_margins[class_idx], margin)
        confidence = (1 + np.tanh(CONFIDENCE_SLOPE * min_margins / 2)) / 2
        predicted = np.argmax(votes + confidence / 2, axis=0)
        return predicted, confidence[predicted, np.arange(len(features))]
