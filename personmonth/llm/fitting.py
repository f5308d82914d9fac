"""Maximum-likelihood fitting of linear models on a training set of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

from personmonth.llm.ngram_features import NgramCounts

type Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MIN_RELATIVE_IMPROVEMENT = 1e-3

# Weak L2 regularization keeps the intercept finite when a class has no examples.
_INTERCEPT_PENALTY = 0.01


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    examples: NgramCounts, labels: np.ndarray, mask: np.ndarray, l2: float
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on the examples in ``mask``; return weights and intercept."""
    penalty = np.append(np.full(examples.n_weights, l2), _INTERCEPT_PENALTY)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = examples.scores(params[:-1]) + params[-1]
        residuals = mask * (sigmoid(scores) - labels)
        value = (
            mask @ (np.logaddexp(0, scores) - labels * scores) + penalty @ params**2 / 2
        )
        return (
            value,
            np.append(examples.gradient(residuals), residuals.sum()) + penalty * params,
        )

    solution = minimize(loss, np.zeros(len(penalty)))
    return solution[:-1], solution[-1]


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out scores to log odds.

    The fit is regularized towards the identity, so uninformative data leaves the scores unchanged.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    identity = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * scores + params[1]
        deviation = params - identity
        residuals = sigmoid(logits) - targets
        value = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + deviation @ deviation / 2
        return value, np.array([residuals @ scores, residuals.sum()]) + deviation

    slope, intercept = (
        minimize(loss, identity) if n_positive and n_negative else identity
    )
    return slope, intercept


def fit_cumulative_logit(
    examples: NgramCounts, grades: np.ndarray, n_grades: int, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and thresholds for ``P(grade > g) = sigmoid(score - threshold[g])``.

    This is McCullagh's proportional-odds model. The thresholds are parameterized by the lowest
    threshold and the log of each gap, which keeps them in increasing order.
    """
    n_weights = examples.n_weights
    penalty = np.append(
        np.full(n_weights, l2), np.full(n_grades - 1, _INTERCEPT_PENALTY)
    )
    inner_counts = np.bincount(grades, minlength=n_grades)[1:-1]

    def get_gaps(params: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(params[n_weights + 1 :], -30, 30))

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[n_weights], *get_gaps(params)])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        # P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper))
        scores = examples.scores(params[:n_weights])
        gaps = get_gaps(params)
        edges = np.array([-np.inf, *get_thresholds(params), np.inf])
        z_lower = edges[grades] - scores
        z_upper = scores - edges[grades + 1]
        gap_term = -np.expm1(-gaps)
        value = (
            np.logaddexp(0, z_lower) + np.logaddexp(0, z_upper)
        ).sum() - inner_counts @ np.log(gap_term)
        lower_grad = sigmoid(z_lower)
        upper_grad = sigmoid(z_upper)
        threshold_grad = (
            np.bincount(grades, lower_grad, n_grades)[1:]
            - np.bincount(grades, upper_grad, n_grades)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1], dtype=float)[::-1]
        increment_grad[1:] = (
            increment_grad[1:] - inner_counts * np.exp(-gaps) / gap_term
        ) * gaps
        gradient = np.append(examples.gradient(upper_grad - lower_grad), increment_grad)
        return value + penalty @ params**2 / 2, gradient + penalty * params

    solution = minimize(loss, np.zeros(len(penalty)))
    return solution[:n_weights], get_thresholds(solution)


def minimize(loss: Loss, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss plateaus over several iterations."""
    value, gradient = loss(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf, value], maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any() and recent_losses[0] - value > _MIN_RELATIVE_IMPROVEMENT * max(
        value, 1
    ):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(params + step))[0] > value + 1e-4 * (step @ gradient):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
        recent_losses.append(value)
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
