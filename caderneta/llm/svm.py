"""Linear support vector machine (SVM) for training sets that fit in a single task."""

import numpy as np

from caderneta.llm.arrays import split_into_chunks

_TOLERANCE = 1e-4


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    cost: float,
    base_margins: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 + cost * sum(hinge^2)`` by Newton steps on the support vectors (Keerthi and DeCoste, 2005).

    Returns the weights and bias of a linear model whose output is added to ``base_margins``.
    """
    solution = np.zeros(features.shape[1] + 1)
    targets = labels - base_margins

    def compute_hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            labels
            * (targets - features @ weights[:-1].astype(features.dtype) - weights[-1]),
            0,
        )

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.square(compute_hinge_losses(weights)).sum()

    for _ in range(100):
        hessian = np.eye(len(solution)) / cost
        rhs = np.zeros(len(solution))
        current_loss = compute_loss(solution)
        for support_indices in split_into_chunks(
            np.flatnonzero(compute_hinge_losses(solution))
        ):
            support_vectors = np.column_stack(
                [features[support_indices], np.ones(len(support_indices))]
            )
            hessian += support_vectors.T @ support_vectors
            rhs += targets[support_indices] @ support_vectors
        step = np.linalg.solve(hessian, rhs) - solution
        while (
            np.abs(step).max() > _TOLERANCE
            and compute_loss(solution + step) >= current_loss
        ):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        solution += step
    return solution[:-1], float(solution[-1])
