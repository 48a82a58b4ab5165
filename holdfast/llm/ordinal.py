"""Cumulative-link (proportional odds) regression on sparse features.

``P(grade > k) = sigmoid(score - thresholds[k])``. The score is the weighted sum of an
example's features and is shared across the ascending thresholds.
"""

import numpy as np

_NUM_ITERATIONS = 600
_STEP_SIZE, _MOMENTUM, _MEMORY = 0.2, 0.9, 0.99


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _thresholds(cuts: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds.

    The first parameter is used as is. Softplus turns the rest into positive increments.
    """
    return np.cumsum(np.concatenate([cuts[:1], np.logaddexp(0, cuts[1:])]))


def fit_ordinal(
    grades: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    n_grades: int,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L2 penalty on the weights.

    The penalty term is ``penalty / 2 * sum(weights ** 2)``. Input is in COO format: example
    ``rows[i]`` has value ``values[i]`` for feature ``features[i]``. Grades are zero-based.
    Training uses full-batch Adam with learning rate decay, so it is deterministic.
    """

    def compute_gradient(weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows, weights[features] * values, len(grades))
        grade_bounds = np.concatenate([[-np.inf], _thresholds(cuts), [np.inf]])
        prob_below = _sigmoid(grade_bounds[grades] - scores)
        prob_above = _sigmoid(scores - grade_bounds[grades + 1])
        gap_term = 1 / np.expm1(np.minimum(np.diff(grade_bounds), 700))[grades]
        threshold_grad = (
            np.bincount(grades, prob_below + gap_term, n_grades)[1:]
            - np.bincount(grades, prob_above + gap_term, n_grades)[:-1]
        )
        cut_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(cuts[1:])
        )
        weight_grad = np.bincount(
            features, (prob_above - prob_below)[rows] * values, n_features
        )
        return np.concatenate([weight_grad + penalty * weights, cut_grad])

    parameters = np.concatenate([np.zeros(n_features), np.ones(n_grades - 1)])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = compute_gradient(parameters[:n_features], parameters[n_features:])
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-9
        parameters -= (
            _STEP_SIZE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (1 - _MOMENTUM**step)
            / scale
        )
    return parameters[:n_features], _thresholds(parameters[n_features:])
