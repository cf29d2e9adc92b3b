"""Compute eigenvectors of a symmetric matrix in single precision and refine them to double with matrix products.

Each refinement step (Ogita and Aishima, 2018) squares the error of eigenvectors with well-separated eigenvalues.
Eigenvalues closer together than that error form a cluster, within which the step only restores orthogonality. Each
cluster is then solved as a subproblem, shifted so that its eigenvalues are well separated (Ogita and Aishima, 2019).
"""

import numpy as np

MAX_REFINEMENT_STEPS = 12
# Eigenvalues are clustered unless their gap exceeds this multiple of the error, which bounds each correction by 1/100.
CLUSTER_SEPARATION_FACTOR = 100


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the corresponding unit eigenvectors as columns.

    Signs are normalized so that the largest-magnitude entry of each eigenvector is positive.
    """
    precision = 4 * len(matrix) * np.finfo(float).eps
    vectors = _solve_eigenvectors(
        matrix, precision, tolerance=precision * np.linalg.norm(matrix, 1)
    )
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / (np.abs(matrix).max() or 1)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors


def _solve_eigenvectors(
    matrix: np.ndarray, precision: float, tolerance: float
) -> np.ndarray:
    """Compute eigenvectors orthonormal to within ``precision``, with off-diagonal residuals at most ``tolerance``."""
    vectors = single_precision_eigenvectors(matrix).astype(np.float64)
    identity = np.eye(len(matrix))
    for _ in range(MAX_REFINEMENT_STEPS):
        ortho_error = identity - vectors.T @ vectors
        projected = _symmetrize(vectors.T @ matrix @ vectors)
        values = np.diag(projected) / (1 - np.diag(ortho_error))
        residuals = (projected + ortho_error * values) * (1 - identity)
        if (
            np.abs(residuals).max() <= tolerance
            and np.abs(ortho_error).max() <= precision
        ):
            return vectors

        cluster_labels = _cluster_eigenvalues(
            values, CLUSTER_SEPARATION_FACTOR * max(np.abs(residuals).max(), tolerance)
        )
        is_unconverged = (
            np.maximum(np.abs(residuals), np.abs(residuals.T)) > tolerance / 2
        )
        needs_rotation = is_unconverged & (cluster_labels != cluster_labels[:, None])
        correction = np.divide(
            residuals,
            values - values[:, None],
            out=np.zeros_like(residuals),
            where=needs_rotation,
        )
        # The correction's symmetric part is half the orthogonality error. Use that directly to avoid rounding error.
        vectors += vectors @ ((correction - correction.T + ortho_error) / 2)
        for cluster in np.flatnonzero(np.bincount(cluster_labels) > 1):
            in_cluster = cluster_labels == cluster
            basis = vectors[:, in_cluster]
            shifted = _symmetrize(
                basis.T @ (matrix @ basis - values[in_cluster].mean() * basis)
            )
            if np.abs(shifted - np.diag(np.diag(shifted))).max() > tolerance / 2:
                vectors[:, in_cluster] = basis @ _solve_eigenvectors(
                    shifted, precision, tolerance / 2
                )
    raise ArithmeticError(
        f"the eigenvectors did not settle in {MAX_REFINEMENT_STEPS} steps"
    )


def _cluster_eigenvalues(values: np.ndarray, max_gap: float) -> np.ndarray:
    """Assign cluster labels, starting a new cluster where consecutive sorted values differ by more than ``max_gap``."""
    order = np.argsort(values)
    labels = np.empty(len(values), int)
    labels[order] = np.cumulative_sum(
        np.diff(values[order]) > max_gap, include_initial=True
    )
    return labels


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
