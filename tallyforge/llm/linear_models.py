"""Newton solvers for small linear classifiers. Both return the weights followed by the intercept."""

import numpy as np

MAX_ITERATIONS = 50
BATCH_SIZE = 4_096


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _solve_ridge(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    num_params = features.shape[1] + 1
    gram = penalty * np.eye(num_params)
    moments = np.zeros(num_params)
    for indices in np.array_split(
        np.flatnonzero(weights), len(features) // BATCH_SIZE + 1
    ):
        batch = np.column_stack([features[indices], np.ones(len(indices))])
        gram += batch.T @ (batch * weights[indices, None])
        moments += batch.T @ (weights * targets)[indices]
    return np.linalg.solve(gram, moments)


def decision_function(features: np.ndarray, model: np.ndarray) -> np.ndarray:
    return features @ model[:-1].astype(features.dtype) + model[-1]


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a support vector machine with squared hinge loss, solved in the primal (Keerthi and DeCoste, 2005)."""
    signs = np.where(labels, 1.0, -1.0)

    def hinge_losses(model: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * decision_function(features, model), 0)

    model = np.zeros(features.shape[1] + 1)
    for _ in range(MAX_ITERATIONS):
        step = (
            _solve_ridge(features, signs, cost * (hinge_losses(model) > 0), 1.0) - model
        )
        trials = [model + step / 2**halvings for halvings in range(6)]
        model = min(
            trials,
            key=lambda trial: trial @ trial + cost * np.sum(hinge_losses(trial) ** 2),
        )
        if np.abs(step).max() < 1e-2:
            break
    return model


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    model = np.zeros(features.shape[1] + 1)
    for _ in range(MAX_ITERATIONS):
        margins = decision_function(features, model)
        probs = sigmoid(margins)
        variances = np.maximum(probs * (1 - probs), 1e-4)
        model = _solve_ridge(
            features, margins + (labels - probs) / variances, variances, penalty
        )
    return model
