"""Matrix-free Jacobi-Davidson for the largest eigenpairs of a symmetric matrix (Sleijpen and van der Vorst, 1996).

Each matrix product is assumed to scan a large table, which costs about the same for one vector as for a few dozen.
All requested eigenpairs are therefore refined as a block, and their correction equations share each product.
"""

from collections.abc import Callable

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Residual tolerance relative to the largest eigenvalue: a small multiple of double-precision machine epsilon.
PRECISION = 32 * np.finfo(float).eps
_BLOCKS_KEPT, _BLOCKS_AT_MOST = 3, 8
_MAX_ITERATIONS = 1000


def largest_eigenpairs(
    matmul: MatrixProduct, size: int, count: int, inner_steps: int = 4, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min(`count`, `size`) largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each iteration computes the Ritz pairs of the search subspace, locks the leading pairs that have converged, and
    expands the subspace with corrections for the rest. If `matmul` is less accurate than PRECISION, as with a very
    long sum, its rounding error sets the tolerance instead.
    """
    count = min(count, size)
    rng = np.random.default_rng(seed)
    eigenvalues = np.empty(0)
    locked = np.empty((size, 0))
    if not count:
        return eigenvalues, locked
    # Oversample so that a nearby eigenvalue does not slow convergence of the last requested pair.
    block_size = min(count + max(count // 2, 4), size)
    basis = _orthonormalize_against(rng.standard_normal((size, block_size)), locked)
    products = matmul(basis)
    rounding_error = np.abs(basis.T @ products - products.T @ basis).max() * np.sqrt(
        size
    )

    for _ in range(_MAX_ITERATIONS):
        ritz_values, basis, products = _ritz_pairs(basis, products)
        residuals = _project_out(locked, products - basis * ritz_values)
        residual_norms = np.linalg.norm(residuals, axis=0)
        threshold = max(
            PRECISION * np.abs(np.append(eigenvalues, ritz_values)).max(),
            2 * rounding_error,
        )
        n_converged = min(
            int(np.cumprod(residual_norms <= threshold).sum()), count - len(eigenvalues)
        )
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if len(eigenvalues) == count:
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], locked[:, order]

        # Each Ritz value is within its residual norm of an eigenvalue. Shifting to the upper bound favours the largest.
        active = slice(n_converged, n_converged + block_size - len(eigenvalues))
        deflation_basis = np.hstack([locked, basis[:, active]])
        basis = basis[:, n_converged:]
        products = products[:, n_converged:]
        if basis.shape[1] >= min(_BLOCKS_AT_MOST * block_size, size - len(eigenvalues)):
            # Restart from the best vectors and recompute their products to discard accumulated rounding error.
            basis = np.linalg.qr(
                _project_out(locked, basis[:, : _BLOCKS_KEPT * block_size])
            )[0]
            products = products[:, :0]
        full_basis = np.hstack([locked, basis])
        new_vectors = full_basis[:, :0]
        # Skip the solve if the corrections would span the entire remaining space: random vectors work just as well.
        if size - full_basis.shape[1] > len(residual_norms[active]):
            corrections = _solve_correction_equations(
                matmul,
                deflation_basis,
                (ritz_values + residual_norms)[active],
                residuals[:, active],
                inner_steps,
            )
            new_vectors = _orthonormalize_against(corrections, full_basis)
        if not new_vectors.shape[1]:
            new_vectors = _orthonormalize_against(
                rng.standard_normal((size, block_size)), full_basis
            )
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(basis[:, products.shape[1] :])])
    raise ArithmeticError(f"Only {len(eigenvalues)} of {count} eigenpairs converged")


def minres(
    matmul: MatrixProduct, rhs: np.ndarray, most_steps: int, tolerance: float = 0.01
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system for each column of `rhs` with MINRES (Paige and Saunders, 1975).

    `matmul` may apply a different matrix to each column. Iteration stops once every residual norm is at most
    `tolerance` times the norm of its right-hand side, or after `most_steps` steps.
    """
    residual_norms = np.linalg.norm(rhs, axis=0)
    threshold = tolerance * residual_norms
    vector = _safe_divide(rhs, residual_norms)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = 0.0
    cos = 1.0
    sin = 0.0
    prev_cos = 1.0
    prev_sin = 0.0
    for _ in range(most_steps):
        if (np.abs(residual_norms) <= threshold).all():
            break
        # The Lanczos step appends the column (beta, alpha, next_beta) to the tridiagonal matrix.
        product = matmul(vector)
        alpha = (vector * product).sum(axis=0)
        product = product - alpha * vector - beta * prev_vector
        next_beta = np.linalg.norm(product, axis=0)
        # The last two Givens rotations and a new one reduce it to (epsilon, delta, gamma) in the triangular factor.
        epsilon = prev_sin * beta
        delta = sin * alpha + prev_cos * cos * beta
        pivot = cos * alpha - prev_cos * sin * beta
        gamma = np.hypot(pivot, next_beta)
        prev_cos = cos
        prev_sin = sin
        cos = _safe_divide(pivot, gamma)
        sin = _safe_divide(next_beta, gamma)

        prev_direction, direction = direction, _safe_divide(
            vector - delta * direction - epsilon * prev_direction, gamma
        )
        solution = solution + cos * residual_norms * direction
        residual_norms = -sin * residual_norms
        prev_vector = vector
        vector = _safe_divide(product, next_beta)
        beta = next_beta
    return solution


def _ritz_pairs(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subspace's Ritz values in descending order, the Ritz vectors, and their matrix products."""
    projected = basis.T @ products
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    most_steps: int,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual for t, where P projects out `deflation_basis`."""

    def projected_matmul(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(vectors) - vectors * shifts)

    return minres(
        projected_matmul, -_project_out(deflation_basis, residuals), most_steps
    )


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the components of `vectors` orthogonal to the orthonormal columns of `basis`."""
    orthogonal = _project_out(
        basis, _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
    )
    directions, singular_values, _ = np.linalg.svd(orthogonal, full_matrices=False)
    return np.linalg.qr(_project_out(basis, directions[:, singular_values > 1e-8]))[0]


def _project_out(orthonormal_basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning zero where the divisor is zero."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
