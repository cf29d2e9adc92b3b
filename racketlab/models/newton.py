"""Newton solver that fits many L2-regularised multinomial logistic regressions in a few shared scans.

A cross-validated search needs dozens of fits, and MLlib would scan the data a hundred times or more for each. With
few features, Newton's method converges in about ten scans, and all fits can share them: each shard computes its
partial gradients and Hessians for every fit, and Spark sums them.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, groupby

import numpy as np

from racketlab.functions.confusion import compute_confusion_matrix
from racketlab.functions.probabilities import softmax
from racketlab.models.shards import Shard, ShardedDataset

MAX_ITERATIONS = 2_000
TOLERANCE = 1e-7
ROWS_AT_ONCE, REGRESSORS_AT_ONCE = 16_384, 1 << 19

# Keeps the intercepts finite when a class is absent, and is negligible otherwise.
INTERCEPT_PENALTY = 1e-8

# Orthonormal basis for zero-sum class scores. The optimum lies in this subspace, so two weight vectors are enough.
CONTRASTS = np.array([[1, 1], [-1, 1], [0, -2]]) / np.sqrt([2, 6])
CLASS_PAIRS = list(combinations(range(len(CONTRASTS)), 2))


@dataclass(frozen=True)
class LogisticProblem:
    """A fit that minimises the weighted log loss plus the L2 penalty ``||w||^2 / (2 * c_value)``.

    ``design`` maps a shard's features to a design matrix; consecutive problems that share it evaluate it once.
    ``row_weights`` holds sample weights indexed by fold and class, with 0 for held-out folds.
    ``hessian_type`` may be ``float32``, which is twice as fast. Hessian precision affects only the steps, not the
    optimum. If the rounding error is too large relative to the penalty, the solver falls back to ``float64``.
    """

    design: Callable[[np.ndarray], np.ndarray]
    width: int
    c_value: float
    row_weights: np.ndarray
    hessian_type: type = np.float64


@dataclass
class LogisticSolution:
    """Fitted weights (intercepts last), the objective value and Hessian at the solution, and the total task time."""

    weights: np.ndarray
    objective: float = np.inf
    hessian: np.ndarray | None = None
    seconds: float = 0.0


def row_weights(
    counts: np.ndarray, held_out: Sequence[int] = (), balanced: bool = True
) -> np.ndarray:
    """Return sample weights by fold and class. ``balanced`` equalises the class totals over the training folds."""
    is_train_fold = ~np.isin(np.arange(len(counts)), held_out)
    sizes = counts[is_train_fold].sum(axis=0)
    class_weights = (
        sizes.sum() / (len(sizes) * np.maximum(sizes, 1))
        if balanced
        else np.ones(len(sizes))
    )
    return np.outer(is_train_fold, class_weights)


def add_intercept(regressors: np.ndarray) -> np.ndarray:
    return np.column_stack([regressors, np.ones(len(regressors))])


def compute_logits(regressors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the class logits. The last column of ``regressors`` must be the intercept column of ones."""
    return regressors @ weights.T @ CONTRASTS.T


def solve(
    shards: ShardedDataset, problems: Sequence[LogisticProblem]
) -> list[LogisticSolution]:
    """Run Newton's method on all problems together, one scan per iteration, until each has converged."""
    solutions = [
        LogisticSolution(np.zeros((CONTRASTS.shape[1], problem.width + 1)))
        for problem in problems
    ]
    problems, trials = list(problems), {
        index: solution.weights for index, solution in enumerate(solutions)
    }
    for _ in range(MAX_ITERATIONS):
        totals = shards.total(partial(_compute_shard_loss_terms, problems, trials))
        for index, weights in trials.items():
            solutions[index].seconds += totals["seconds"][index]
            if _needs_higher_precision(problems[index], terms := totals[str(index)]):
                problems[index] = replace(problems[index], hessian_type=np.float64)
            else:
                trials[index] = _next_candidate_weights(
                    problems[index], solutions[index], weights, terms
                )
        trials = {
            index: weights for index, weights in trials.items() if weights is not None
        }
        if not trials:
            break
    return solutions


def confusion_matrices_by_fold(
    shards: ShardedDataset,
    problems: Sequence[LogisticProblem],
    solutions: Sequence[LogisticSolution],
) -> np.ndarray:
    """Compute a confusion matrix for each solution and fold."""
    weights = {index: solution.weights for index, solution in enumerate(solutions)}
    folds = shards.folds

    def evaluate_shard(shard: Shard) -> dict[str, np.ndarray]:
        matrices = np.zeros((len(problems), len(folds), len(CONTRASTS), len(CONTRASTS)))
        for index, rows, regressors in _iter_design_batches(
            shard, problems, list(weights)
        ):
            predicted = compute_logits(regressors, weights[index]).argmax(axis=1)
            for fold in folds:
                matrices[index, fold] += compute_confusion_matrix(
                    shard.labels[rows], predicted, shard.folds[rows] == fold
                )
        return {"matrices": matrices}

    return shards.total(evaluate_shard)["matrices"]


def _l2_penalty(problem: LogisticProblem) -> np.ndarray:
    return np.tile(
        [1 / problem.c_value] * problem.width + [INTERCEPT_PENALTY],
        (CONTRASTS.shape[1], 1),
    )


def _compute_hessian(problem: LogisticProblem, terms: np.ndarray) -> np.ndarray:
    """Assemble the objective's Hessian. Each class pair contributes curvature along the difference of its logits."""
    penalty = _l2_penalty(problem).ravel()
    diffs = [CONTRASTS[a] - CONTRASTS[b] for a, b in CLASS_PAIRS]
    curvatures = terms[1 + len(penalty) :].reshape(
        len(CLASS_PAIRS), problem.width + 1, -1
    )
    return sum(
        np.kron(np.outer(diff, diff), curvature)
        for diff, curvature in zip(diffs, curvatures, strict=True)
    ) + np.diag(penalty)


def _needs_higher_precision(problem: LogisticProblem, terms: np.ndarray) -> bool:
    """Check whether rounding error in the Hessian removed over half of the curvature guaranteed by the L2 penalty."""
    if problem.hessian_type is np.float64 or not np.isfinite(terms[0]):
        return False
    try:
        np.linalg.cholesky(
            _compute_hessian(problem, terms) - np.diag(_l2_penalty(problem).ravel() / 2)
        )
    except np.linalg.LinAlgError:
        return True
    return False


def _next_candidate_weights(
    problem: LogisticProblem,
    solution: LogisticSolution,
    weights: np.ndarray,
    terms: np.ndarray,
) -> np.ndarray | None:
    """Return the next weights to evaluate, or None once converged.

    If ``weights`` worsened the objective, backtrack by halving the step. Otherwise, update ``solution`` in place and
    take another Newton step.
    """
    penalty, (loss, gradient, _) = _l2_penalty(problem), np.split(
        terms, [1, 1 + weights.size]
    )
    objective = loss[0] + (penalty * weights**2).sum() / 2
    if not np.isfinite(objective):
        raise FloatingPointError("the features are too large for a regression")
    if objective > solution.objective * (1 + TOLERANCE):
        return (solution.weights + weights) / 2

    solution.weights, solution.objective = weights, objective
    solution.hessian = _compute_hessian(problem, terms)
    gradient = gradient + (penalty * weights).ravel()
    step = np.linalg.solve(solution.hessian, gradient)
    if gradient @ step > TOLERANCE * max(objective, 1):
        return weights - step.reshape(weights.shape)
    solution.weights = weights - step.reshape(weights.shape)
    return None


def _iter_design_batches(
    shard: Shard, problems: Sequence[LogisticProblem], problem_indices: list[int]
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield ``(problem index, row slice, design matrix)`` for each batch of shard rows and each selected problem."""
    n_cols = max((problems[index].width for index in problem_indices), default=0) + 1
    batch_size = min(ROWS_AT_ONCE, REGRESSORS_AT_ONCE // n_cols)
    for start in range(0, len(shard.ids), batch_size):
        rows = slice(start, start + batch_size)
        for design_fn, group in groupby(
            problem_indices, lambda index: problems[index].design
        ):
            regressors = add_intercept(design_fn(shard.x[rows]))
            yield from ((index, rows, regressors) for index in group)


def _compute_shard_loss_terms(
    problems: Sequence[LogisticProblem], trials: dict[int, np.ndarray], shard: Shard
) -> dict[str, np.ndarray]:
    totals = defaultdict(float)
    seconds = np.zeros(len(problems))
    for index, rows, regressors in _iter_design_batches(shard, problems, list(trials)):
        start_time = time.perf_counter()
        labels = shard.labels[rows]
        sample_weight = problems[index].row_weights[shard.folds[rows], labels]
        train_rows = (
            slice(None) if sample_weight.all() else np.flatnonzero(sample_weight)
        )
        train_batch = (
            regressors[train_rows],
            labels[train_rows],
            sample_weight[train_rows],
        )
        totals[str(index)] += _compute_loss_terms(
            *train_batch, trials[index], problems[index].hessian_type
        )
        seconds[index] += time.perf_counter() - start_time
    return totals | {"seconds": seconds}


def _compute_loss_terms(
    regressors: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    weights: np.ndarray,
    hessian_type: type,
) -> np.ndarray:
    """Return a batch's log loss, gradient and curvature per class pair, concatenated into one vector."""
    logits = CONTRASTS @ (weights @ regressors.T)
    proba = softmax(logits, axis=0)
    loss = (
        logits.max(axis=0)
        - np.log(proba.max(axis=0))
        - logits[labels, np.arange(len(labels))]
    )
    expected_contrasts = CONTRASTS.T @ proba
    gradient = (
        (expected_contrasts - CONTRASTS.T[:, labels]) * sample_weight @ regressors
    )
    cast_regressors = regressors.astype(hessian_type, copy=False)

    def compute_curvature(a: int, b: int) -> np.ndarray:
        scaled = (
            cast_regressors
            * np.sqrt(sample_weight * proba[a] * proba[b]).astype(hessian_type)[:, None]
        )
        return (
            scaled.T @ scaled
        ).ravel()  # The product is symmetric, so NumPy computes only half of it.

    return np.concatenate(
        [
            [sample_weight @ loss],
            gradient.ravel(),
            *(compute_curvature(*pair) for pair in CLASS_PAIRS),
        ]
    )
