"""Feature selection and model fitting on a bounded labelled sample with sparse binary features."""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import sigmoid

_TOLERANCE, _MAX_SWEEPS = 1e-3, 100


@dataclass(frozen=True)
class SparseSample:
    """A binary feature matrix in coordinate (COO) format, with a label in [0, 1] for each row.

    Row ``rows[i]`` has feature ``features[i]``, and ``width`` is the total number of features.
    """

    labels: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    width: int


def cover_positives(
    sample: SparseSample,
    row_mask: np.ndarray,
    feature_mask: np.ndarray,
    min_gain: float,
) -> list[int]:
    """Select features that occur in many positive and few negative rows, by greedy set cover.

    Only the rows and features selected by the masks are considered. Each step picks the feature
    with the highest gain: newly covered positive rows minus three times its negative rows. Once a
    group of near duplicates is covered, other features they share gain nothing from those rows.
    """
    is_eligible = row_mask[sample.rows] & feature_mask[sample.features]
    rows = sample.rows[is_eligible]
    features = sample.features[is_eligible]
    penalty = 3 * np.bincount(features, 1 - sample.labels[rows], sample.width)
    uncovered_labels = sample.labels.copy()
    selected = []
    while len(rows):
        gains = np.bincount(features, uncovered_labels[rows], sample.width) - penalty
        if gains.max() < min_gain:
            break
        selected.append(int(gains.argmax()))
        uncovered_labels[rows[features == selected[-1]]] = 0
        is_uncovered = uncovered_labels[rows] > 0
        rows = rows[is_uncovered]
        features = features[is_uncovered]
    return selected


def fit_logistic(
    sample: SparseSample, l1: float, l2: float
) -> tuple[float, np.ndarray]:
    """Fit elastic-net logistic regression by coordinate descent and return (intercept, weights)."""
    sorted_rows = sample.rows[np.argsort(sample.features, kind="stable")]
    feature_counts = np.bincount(sample.features, minlength=sample.width)
    rows_by_feature = np.split(sorted_rows, np.cumsum(feature_counts))
    labels = sample.labels
    weights = np.zeros(sample.width)
    intercept = float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)))
    log_odds = np.full(len(labels), intercept)

    def update_coordinate(
        weight: float, rows: np.ndarray | slice, l1_penalty: float
    ) -> float:
        predicted = sigmoid(log_odds[rows])
        curvature = predicted @ (1 - predicted) + l2
        newton_weight = (
            weight - ((predicted - labels[rows]).sum() + l2 * weight) / curvature
        )
        step = np.clip(
            np.sign(newton_weight) * max(abs(newton_weight) - l1_penalty / curvature, 0)
            - weight,
            -1,
            1,
        )
        log_odds[rows] += step
        return weight + step

    for _ in range(_MAX_SWEEPS if len(labels) else 0):
        previous_log_odds = log_odds.copy()
        residuals = (sigmoid(log_odds) - labels)[sample.rows]
        gradient_exceeds_l1 = (
            np.abs(np.bincount(sample.features, residuals, sample.width)) > l1
        )
        for feature in np.flatnonzero(gradient_exceeds_l1 | (weights != 0)):
            weights[feature] = update_coordinate(
                weights[feature], rows_by_feature[feature], l1
            )
        intercept = update_coordinate(intercept, slice(None), 0)
        if np.abs(log_odds - previous_log_odds).max() < _TOLERANCE:
            break
    return float(intercept), weights
