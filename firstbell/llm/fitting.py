"""Shared training utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

MAX_EXAMPLES = 200_000

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled IDs by hash and return their ``text`` and integer ``label``.

    The limit allows the labels to be broadcast, so the corpus is not shuffled. Labels with a null ID or value are
    ignored. If an ID has multiple labels, the highest is used.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    ).dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    # Downsample first so that the final aggregation and sort stay small regardless of the number of labels.
    candidates = valid_labels.filter(
        sample_key < 2 * max_examples / max(valid_labels.count(), 1)
    )
    sampled_labels = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective, x0: np.ndarray, max_steps: int = 200, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimise a smooth function using L-BFGS with backtracking line search.

    ``objective`` must return the function's value and gradient.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) or np.isnan(trial[0]):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximation, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
