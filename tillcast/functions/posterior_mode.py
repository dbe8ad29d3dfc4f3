"""Batched posterior mode estimation for small penalised regressions, for use inside Spark tasks.

Each problem has *smooth* coefficients ``a`` with a standard normal prior, *sparse* coefficients
``d`` with a Laplace prior, and an unknown noise level. Its mode minimises::

    n ln(sigma) + RSS / (2 sigma^2) + 2 sigma^2 + |a|^2 / 2 + rate * sum|d|

A problem is given by the Gram matrix of its columns ``[smooth | sparse | target]``. The first
axis of every array indexes problems. Convergence is checked per problem, so each result is
independent of the others in the batch.
"""

from typing import NamedTuple

import numpy as np

MIN_SIGMA = 0.001
_MAX_STEPS = 200
_N_VARIANCE_LEVELS = 8
_TOLERANCE = 1e-7
_JITTER = 1e-12


class PosteriorMode(NamedTuple):
    smooth: np.ndarray
    sparse: np.ndarray
    sigma: np.ndarray
    objective: np.ndarray
    converged: np.ndarray


class _Problems(NamedTuple):
    """Problems in the eigenbasis of their smooth columns, where a ridge fit reduces to division."""

    n_obs: np.ndarray
    spectrum: np.ndarray
    coupling: np.ndarray
    rest: np.ndarray

    def take(self, rows: np.ndarray) -> "_Problems":
        return self._make(values[rows] for values in self)

    def eliminate_smooth(self, variance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit a ridge regression of ``[sparse | target]`` on the smooth columns.

        Returns the coefficients and the reduced Gram matrix (the Schur complement).
        """
        ridge = self.coupling / (self.spectrum + variance[:, None])[:, :, None]
        return ridge, self.rest - self.coupling.mT @ ridge

    def fit_target(
        self, rows: np.ndarray, variance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute only the target column of :meth:`eliminate_smooth` for the selected problems."""
        coupling = self.coupling[rows]
        ridge = coupling[:, :, -1] / (self.spectrum[rows] + variance[:, None])
        return ridge, self.rest[rows, -1] - np.vecmat(ridge, coupling)


def posterior_mode(
    gram: np.ndarray, n_obs: np.ndarray, n_smooth: int, rate: float
) -> PosteriorMode:
    """Minimise each objective by alternating an exact lasso step with a noise variance update.

    The variance update is monotone, so starting from above reaches the local minimum with the
    highest variance, and starting from below the one with the lowest. They nearly always coincide,
    which proves the minimum unique. Otherwise, intermediate variances are tried too, and the
    result with the lowest objective is kept.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:, :n_smooth, :n_smooth])
    sparse_target_gram = gram[:, n_smooth:, n_smooth:] + _JITTER * np.eye(
        gram.shape[1] - n_smooth
    )
    coupling = eigenvectors.mT @ gram[:, :n_smooth, n_smooth:]
    problems = _Problems(
        n_obs, np.maximum(eigenvalues, 0), coupling, sparse_target_gram
    )

    initial_sparse = np.zeros_like(sparse_target_gram[:, 0, :-1])
    mode = _minimize_objective(
        problems,
        _optimal_variance(sparse_target_gram[:, -1, -1], n_obs),
        initial_sparse,
        rate,
    )

    def restart(rows: np.ndarray, variance: np.ndarray) -> np.ndarray:
        candidate = _minimize_objective(
            problems.take(rows), variance, mode.sparse[rows], rate
        )
        improved = candidate.objective < mode.objective[rows] - _TOLERANCE
        for best_values, candidate_values in zip(mode, candidate, strict=True):
            best_values[rows[improved]] = candidate_values[improved]
        return candidate.sigma**2

    rows = np.arange(len(n_obs))
    max_variance = mode.sigma**2
    min_variance = restart(rows, _variance_lower_bound(problems))
    multimodal = ~np.isclose(min_variance, max_variance, rtol=1e-3, atol=0)
    for variance in np.geomspace(
        min_variance[multimodal], max_variance[multimodal], _N_VARIANCE_LEVELS
    )[1:-1]:
        restart(rows[multimodal], variance)
    return mode._replace(smooth=np.matvec(eigenvectors, mode.smooth))


def _optimal_variance(rss: np.ndarray, n_obs: np.ndarray) -> np.ndarray:
    """Return the sigma^2 that minimises the objective for a given residual sum of squares."""
    rss = np.maximum(rss, 0)
    return np.maximum(2 * rss / (n_obs + np.sqrt(n_obs**2 + 16 * rss)), MIN_SIGMA**2)


def _variance_lower_bound(problems: _Problems) -> np.ndarray:
    """Return the noise variance of a nearly unpenalised fit, a lower bound for every minimum."""
    floor = np.full(len(problems.n_obs), MIN_SIGMA**2)
    ridge, reduced_gram = problems.eliminate_smooth(floor)
    sparse = np.linalg.solve(reduced_gram[:, :-1, :-1], reduced_gram[:, :-1, -1:])[
        ..., 0
    ]
    return _optimal_variance(
        _solve_smooth_coefficients(ridge, reduced_gram, sparse, floor)[1],
        problems.n_obs,
    )


def _solve_smooth_coefficients(
    ridge, reduced_gram, sparse, variance
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal smooth coefficients given ``sparse``, and the residual sum of squares."""
    residual_weights = np.column_stack([-sparse, np.ones(len(sparse))])
    smooth = np.matvec(ridge, residual_weights)
    penalized_rss = np.vecdot(
        residual_weights, np.matvec(reduced_gram, residual_weights)
    )
    return smooth, penalized_rss - variance * np.vecdot(smooth, smooth)


def _minimize_objective(
    problems: _Problems, variance: np.ndarray, sparse: np.ndarray, rate: float
) -> PosteriorMode:
    smooth = np.zeros_like(problems.spectrum)
    rss = np.zeros_like(variance)
    pending = np.arange(len(variance))
    converged = np.zeros(len(variance), bool)
    for _ in range(_MAX_STEPS):
        if not pending.size:
            break
        prev_variance = variance[pending]

        # Fast path: in most problems all sparse coefficients stay at zero, which can be checked
        # from the target column alone.
        target_ridge, reduced_target = problems.fit_target(pending, prev_variance)
        smooth[pending], rss[pending] = target_ridge, reduced_target[
            :, -1
        ] - prev_variance * np.vecdot(target_ridge, target_ridge)
        converged[pending] = True
        exceeds_penalty = np.abs(reduced_target[:, :-1]) > rate * prev_variance[:, None]
        rows = pending[(exceeds_penalty | (sparse[pending] != 0)).any(axis=1)]
        if rows.size:
            row_variance = variance[rows]
            ridge, reduced_gram = problems.take(rows).eliminate_smooth(row_variance)
            hessian = reduced_gram[:, :-1, :-1]
            rhs = reduced_gram[:, :-1, -1]
            sparse[rows], converged[rows] = _solve_lasso(
                hessian, rhs, rate * row_variance, sparse[rows]
            )
            smooth[rows], rss[rows] = _solve_smooth_coefficients(
                ridge, reduced_gram, sparse[rows], row_variance
            )
        variance[pending] = _optimal_variance(rss[pending], problems.n_obs[pending])
        pending = pending[
            np.abs(variance[pending] - prev_variance) > _TOLERANCE * prev_variance
        ]
    converged[pending] = False
    noise_terms = (
        problems.n_obs * np.log(variance) / 2 + rss / (2 * variance) + 2 * variance
    )
    prior_terms = np.vecdot(smooth, smooth) / 2 + rate * np.abs(sparse).sum(axis=1)
    return PosteriorMode(
        smooth, sparse, np.sqrt(variance), noise_terms + prior_terms, converged
    )


def _solve_lasso(gram, target, penalty, warm_start) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``x'Gx/2 - target'x + penalty*sum|x|`` by active sets (Osborne et al., 2000).

    Adjacent trend hinges are almost collinear, so coordinate descent converges slowly. The
    active-set method needs only a few exact solves, and one with a warm start. Returns the
    solutions and a mask of those that converged within the iteration limit.
    """
    solution = warm_start.copy()
    signs = np.sign(warm_start)
    penalty = penalty[:, None]
    pending = np.flatnonzero(((signs != 0) | (np.abs(target) > penalty)).any(axis=1))
    for _ in range(_MAX_STEPS):
        if not pending.size:
            break
        x = solution[pending]
        sign = signs[pending]
        hessian = gram[pending]
        active = sign != 0
        candidate = _solve_active(
            hessian, target[pending] - penalty[pending] * sign, active
        )

        # Step towards the candidate; drop any coefficient that reaches zero from the active set.
        crosses_zero = candidate * sign < 0
        step_to_zero = np.divide(
            x, x - candidate, out=np.full_like(x, np.inf), where=crosses_zero
        )
        step = np.minimum(step_to_zero.min(axis=1, keepdims=True), 1)
        sign[step_to_zero <= step] = 0
        x = np.where(sign != 0, x + step * (candidate - x), 0)

        # After a full step, activate the coefficient whose gradient exceeds the penalty the most.
        blocked = crosses_zero.any(axis=1)
        neg_gradient = np.where(active, 0, target[pending] - np.matvec(hessian, x))
        entering = np.abs(neg_gradient).argmax(axis=1)
        should_add = ~blocked & (
            np.abs(neg_gradient) > penalty[pending] * (1 + _TOLERANCE)
        ).any(axis=1)
        sign[should_add, entering[should_add]] = np.sign(
            neg_gradient[should_add, entering[should_add]]
        )

        solution[pending], signs[pending] = x, sign
        pending = pending[blocked | should_add]
    converged = np.ones(len(solution), bool)
    converged[pending] = False
    return solution, converged


def _solve_active(gram: np.ndarray, rhs: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Solve for the active coefficients, in systems only as wide as the largest active set."""
    width = max(active.sum(axis=1).max(), 1)
    rows = np.arange(len(gram))[:, None]
    cols = np.argsort(~active, stable=True)[:, :width]
    mask = active[rows, cols]
    system = gram[rows[:, :, None], cols[:, :, None], cols[:, None, :]]
    system = np.where(mask[:, :, None] & mask[:, None, :], system, np.eye(width))
    solution = np.zeros_like(rhs)
    solution[rows, cols] = np.linalg.solve(system, (mask * rhs[rows, cols])[..., None])[
        ..., 0
    ]
    return solution
