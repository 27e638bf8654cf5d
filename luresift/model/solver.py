"""Distributed linear model solver whose number of passes is nearly independent of the row count.

As the dataset grows, regularisation weakens relative to the loss and plain L-BFGS needs more iterations. This solver
preconditions it with an initial inverse Hessian estimated from the data: each task runs one SGD epoch over its blocks
to approximate the Newton step, and the results are averaged (after Agarwal, Bullins and Hazan, "Second-order
stochastic optimization for machine learning in linear time", JMLR 2017). Longer epochs give better estimates, which
offsets the worse conditioning. One SGD epoch on the loss itself provides the initial point. The objective and
gradient are always computed over all rows, so the estimates affect only the speed of convergence.

Models trained on overlapping rows, as in cross-validation, share one cached copy of the data and every pass over it.
Their optimiser state is independent: each fit takes its own steps and checks convergence on its own gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import batched, count
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from luresift.model.features import FeatureExpressions
from luresift.model.packed import BLOCK_ROWS, Block, BlockMatrix, pack_blocks

# Convergence tolerances for the gradient norm: absolute, and relative to the total row weight. The smaller applies.
_TOLERANCE = 0.2
_RELATIVE_TOLERANCE = 1e-6

# The intercept is the coefficient of a constant feature, about as large as the most common terms combined.
_CONSTANT = 0.2

# The L-BFGS history size, and the relative objective decrease in a single step that resets the history as stale.
_MEMORY = 10
_OUTDATING_GAIN = 0.01

# Step sizes for the backtracking line search, and its sufficient decrease (Armijo) constant.
_STEP_LENGTHS = tuple(3.0**-power for power in range(20))
_SUFFICIENT_GAIN = 1e-4

# Initial SGD learning rate as a fraction of the largest stable rate. Halved whenever the line search backtracks.
_BOLDNESS = 0.8
_MAX_MOMENTUM = 0.97

# Interval, in blocks, at which SGD re-estimates the maximum curvature and updates the iterate average.
_STRIDE = 8

# Up to this many tasks send their partial sums directly to the driver, with no intermediate reduce stage.
_DIRECT_TASKS = 64

# Blocks processed per model before switching to the next, which keeps the model's vectors in the CPU cache.
_BLOCKS_PER_TURN = 4

# Returns the per-row first and second derivatives of a loss, given the scaled coefficients.
_DerivativeFn = Callable[[BlockMatrix, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Task-side coroutine for one fit and one pass: receives blocks one at a time and yields its running result.
_Accumulator = Generator[np.ndarray, BlockMatrix, None]

# Driver-side coroutine for part of a fit. Per pass, yields an accumulator factory and receives the sum over all tasks.
_Result = TypeVar("_Result")
_Passes = Generator[Callable[[], _Accumulator], np.ndarray, _Result]


class SoftplusLoss(NamedTuple):
    """``softplus(sharpness * (margin - score for the true class)) / sharpness``.

    By default this is the logistic loss. With a margin of 1, it is at most ``ln(2) / sharpness`` above the hinge loss.
    """

    sharpness: float = 1.0
    margin: float = 0.0

    def logits(self, scores: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Convert scores to logits whose logistic loss is ``sharpness`` times this loss."""
        return self.sharpness * (scores + self.margin * (1 - 2.0 * label))

    def curvature(self, logits: np.ndarray) -> np.ndarray:
        """Return the curvature for a Newton step. Hinge loss is piecewise linear, so it uses a quadratic bound."""
        return self.sharpness * (
            0.5 / np.hypot(2, logits)
            if self.margin
            else (1 - np.tanh(logits / 2) ** 2) / 4
        )


class Solution(NamedTuple):
    """Fitted parameters and convergence status."""

    coefficients: np.ndarray
    intercept: float
    iterations: int
    converged: bool


class TrainingProblem(NamedTuple):
    """A model's training row filter, class sizes and IDF vector, which is 0 for terms outside its vocabulary."""

    subset: Column
    class_sizes: Mapping[int, int]
    idf: np.ndarray


@dataclass(frozen=True)
class Solver:
    """Fits one ``model`` on cached ``blocks``, with one parameter per term plus one for the constant feature."""

    blocks: RDD
    model: int
    n_rows: int
    n_packed: int
    class_weights: np.ndarray
    scale: np.ndarray
    loss: SoftplusLoss = field(default_factory=SoftplusLoss)

    def minimise(
        self,
        c: float,
        max_iterations: int,
        start: Solution | None = None,
        ftol: float = 0,
    ) -> Solution:
        """Minimise ``|coef|^2 / 2 + c * sum(weight * loss)``, with an unpenalised intercept.

        If ``ftol`` is set, also stop once the relative objective decrease of a full step falls below it.
        """
        return _run_fits(
            self.blocks, {self.model: self._fit(c, max_iterations, start, ftol)}
        )[0]

    def _fit(
        self,
        c: float,
        max_iterations: int,
        start: Solution | None = None,
        ftol: float = 0,
    ) -> _Passes[Solution]:
        if start:
            params = np.append(start.coefficients, start.intercept / _CONSTANT)
        else:
            params = yield from self._first_guess(c)
        tolerance = min(_TOLERANCE, _RELATIVE_TOLERANCE * c * self.n_rows)
        history = []
        iterations = 0
        value, gradient = yield from self._objective(params, c)
        lr_factor, ftol_reached = _BOLDNESS, False
        while (
            np.linalg.norm(gradient) > tolerance
            and iterations < max_iterations
            and not ftol_reached
        ):
            iterations += 1
            direction = yield from self._direction(
                params, gradient, history, c, lr_factor
            )
            if not (is_descent := gradient @ direction < 0):
                direction = -gradient / (1 + c * self.n_rows)
                history = []
                lr_factor = lr_factor / 2
            for step_size in _STEP_LENGTHS:
                step = step_size * direction
                next_value, next_gradient = yield from self._objective(params + step, c)
                # By convexity, a non-positive directional derivative implies a decrease, even if rounding hides it.
                if (
                    next_gradient @ step <= 0
                    or next_value <= value + _SUFFICIENT_GAIN * (gradient @ step)
                ):
                    break
            else:
                break
            lr_factor = lr_factor / 2 if step_size < 1 else lr_factor
            ftol_reached = (
                step_size == 1 and is_descent and abs(value - next_value) < ftol * value
            )
            grad_diff = next_gradient - gradient
            keep_history = (
                value - next_value < _OUTDATING_GAIN * value and step @ grad_diff > 0
            )
            history = [*history, (step, grad_diff)][-_MEMORY:] if keep_history else []
            params = params + step
            value = next_value
            gradient = next_gradient
        converged = ftol_reached or np.linalg.norm(gradient) <= tolerance
        return Solution(params[:-1], params[-1] * _CONSTANT, iterations, converged)

    def _direction(
        self,
        params: np.ndarray,
        gradient: np.ndarray,
        history: list,
        c: float,
        lr_factor: float,
    ) -> _Passes[np.ndarray]:
        """Compute the search direction with the L-BFGS two-loop recursion, preconditioned by ``_newton_step``."""
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = yield from self._newton_step(params, direction, c, lr_factor)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        return direction

    def _objective(
        self, params: np.ndarray, c: float
    ) -> _Passes[tuple[float, np.ndarray]]:
        """Compute the objective and its gradient."""
        scaled_params = params * self.scale
        class_weights = c * self.class_weights
        loss = self.loss

        def accumulate_grad_and_loss() -> _Accumulator:
            grad_and_loss = np.zeros(len(scaled_params) + 1)
            while True:
                matrix = yield grad_and_loss
                logit = loss.logits(matrix.times(scaled_params), matrix.label)
                sample_weight = class_weights[matrix.label] * matrix.is_member
                grad_and_loss[-1] += (
                    sample_weight
                    @ (np.logaddexp(0, logit) - matrix.label * logit)
                    / loss.sharpness
                )
                matrix.add_up(
                    sample_weight * ((1 + np.tanh(logit / 2)) / 2 - matrix.label),
                    grad_and_loss[:-1],
                )

        totals, penalised = (yield accumulate_grad_and_loss), np.append(params[:-1], 0)
        return (
            totals[-1] + penalised @ penalised / 2,
            totals[:-1] * self.scale + penalised,
        )

    def _first_guess(self, c: float) -> _Passes[np.ndarray]:
        """Initialise the parameters with one SGD epoch, at a reduced learning rate to tolerate label noise."""
        loss = self.loss

        def compute_derivatives(
            matrix: BlockMatrix, scaled_params: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            slope = (
                1 + np.tanh(loss.logits(matrix.times(scaled_params), matrix.label) / 2)
            ) / 2 - matrix.label
            # The slope bounds the curvature and, unlike it, does not vanish for badly misclassified rows.
            return slope, loss.sharpness * np.abs(slope)

        return self._descend(
            compute_derivatives, np.zeros(len(self.scale)), c, _BOLDNESS / 4
        )

    def _newton_step(
        self, params: np.ndarray, vector: np.ndarray, c: float, lr_factor: float
    ) -> _Passes[np.ndarray]:
        """Approximate the product of the inverse Hessian and ``vector``."""
        # Store the parameters in the real part and the SGD iterate in the imaginary part, so one product scores both.
        packed_params = (params * self.scale).astype(np.complex64)
        loss = self.loss

        def compute_derivatives(
            matrix: BlockMatrix, scaled_iterate: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            packed_params.imag = scaled_iterate
            scores = matrix.times(packed_params)
            curvature = loss.curvature(loss.logits(scores.real, matrix.label))
            return curvature * scores.imag, curvature

        return self._descend(compute_derivatives, vector, c, lr_factor)

    def _descend(
        self, deriv_fn: _DerivativeFn, vector: np.ndarray, c: float, lr_factor: float
    ) -> _Passes[np.ndarray]:
        """Approximately minimise ``|x|^2 / 2 + c * sum(weight * loss) - vector @ x`` with one SGD epoch per task.

        The few directions shared by most texts have high curvature and limit the learning rate. Nesterov momentum
        raises the effective rate in the others, as far as gradient noise allows. Single precision is sufficient here.
        """
        scale, vector = self.scale.astype(np.float32), vector.astype(np.float32)
        class_weights = c * self.class_weights * self.n_packed / BLOCK_ROWS

        def run_sgd_epoch() -> _Accumulator:
            iterate, velocity, average, step = np.zeros((4, len(vector)), np.float32)
            max_curvature, moments = 0.0, np.zeros(2)
            for block_idx in count():
                matrix = yield average
                scaled_iterate = np.multiply(iterate, scale, out=step)
                slope, curvature = (
                    class_weights[matrix.label]
                    * matrix.is_member
                    * deriv_fn(matrix, scaled_iterate)
                )
                if block_idx % _STRIDE == 0:
                    matrix.add_up(curvature, curvature_sums := np.zeros_like(step))
                    # All weights are non-negative, so the largest row sum bounds the eigenvalues.
                    max_curvature = max(
                        0.9 * max_curvature,
                        matrix.times(curvature_sums * scale * scale).max(),
                    )
                max_curvature = max(max_curvature, 2 * curvature.max())
                moments = 0.95 * moments + (curvature.sum(), curvature @ curvature)
                noise = 1 + moments[1] / (1 + moments[0])
                momentum = float(
                    min(
                        max(1 - noise / (1 + max_curvature) / lr_factor, 0),
                        _MAX_MOMENTUM,
                    )
                )
                step.fill(0)
                matrix.add_up(slope, step)
                step *= scale
                step += iterate
                step -= vector
                step *= -1 / float(1 + max_curvature)
                velocity += step
                velocity *= momentum
                iterate += step
                iterate += velocity
                if block_idx < _STRIDE or block_idx % _STRIDE == 0:
                    average += (iterate - average) / (1 + block_idx / _STRIDE**2)

        return (yield run_sgd_epoch).astype(float) / self.blocks.getNumPartitions()


def minimise_jointly(
    solvers: Sequence[Solver], c: float, max_iterations: int
) -> list[Solution]:
    """Fit all solvers from one ``solvers_for`` call together, using only as many passes as the slowest needs."""
    return _run_fits(
        solvers[0].blocks,
        {solver.model: solver._fit(c, max_iterations) for solver in solvers},
    )


def _run_fits(blocks: RDD, fits: Mapping[int, _Passes[Solution]]) -> list[Solution]:
    """Run every fit to completion, sharing each pass over the data among the active fits."""
    pending = {model_id: next(fit) for model_id, fit in fits.items()}
    solutions = {}
    while pending:
        for model_id, totals in _aggregate_blocks(blocks, pending).items():
            try:
                pending[model_id] = fits[model_id].send(totals)
            except StopIteration as stop:
                solutions[model_id] = stop.value
                del pending[model_id]
    return [solutions[model_id] for model_id in fits]


def _aggregate_blocks(
    blocks: RDD, factories: Mapping[int, Callable[[], _Accumulator]]
) -> dict[int, np.ndarray]:
    def aggregate_partition(
        partition: Iterable[tuple],
    ) -> Iterator[dict[int, np.ndarray]]:
        accumulators = {model_id: factory() for model_id, factory in factories.items()}
        results = {model_id: next(acc) for model_id, acc in accumulators.items()}
        for matrices in batched(
            (BlockMatrix(Block(*arrays)) for arrays in partition), _BLOCKS_PER_TURN
        ):
            for model_id, acc in accumulators.items():
                for matrix in matrices:
                    results[model_id] = acc.send(matrix.of_model(model_id))
        yield results

    return blocks.mapPartitions(aggregate_partition).treeReduce(
        lambda left, right: {
            model_id: left[model_id] + right[model_id] for model_id in left
        },
        depth=1 if blocks.getNumPartitions() <= _DIRECT_TASKS else 2,
    )


@contextmanager
def solvers_for(
    documents: DataFrame,
    n_documents: int,
    features: FeatureExpressions,
    problems: Sequence[TrainingProblem],
    tasks: int,
) -> Iterator[list[Solver]]:
    """Yield one solver per problem, with balanced class weights. Documents are cached once, until the context exits."""
    load_index = features.index_loader()
    idfs = np.array([problem.idf for problem in problems])
    # Partition and sort by hash so every block is a representative sample, regardless of the storage order.
    shuffle_key = xxhash64("msg_id" if "msg_id" in documents.columns else "processed")
    flags = (
        problem.subset.eqNullSafe(True).alias(f"in_{model_id}")
        for model_id, problem in enumerate(problems)
    )
    shuffled = (
        documents.repartition(tasks, shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("processed", "label", *flags)
    )
    blocks = shuffled.rdd.mapPartitions(
        lambda rows: map(tuple, pack_blocks(load_index(), rows, idfs))
    )

    def build_solver(model_id: int, problem: TrainingProblem) -> Solver:
        n_rows = sum(problem.class_sizes.values())
        class_weights = n_rows / (
            2 * np.array([problem.class_sizes[0], problem.class_sizes[1]])
        )
        return Solver(
            blocks,
            model_id,
            n_rows,
            n_documents,
            class_weights,
            np.append(problem.idf, _CONSTANT),
        )

    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield [
            build_solver(*indexed_problem) for indexed_problem in enumerate(problems)
        ]
    finally:
        blocks.unpersist()


@contextmanager
def solver_for(
    documents: DataFrame,
    features: FeatureExpressions,
    idf: np.ndarray,
    class_sizes: Mapping[int, int],
    tasks: int,
) -> Iterator[Solver]:
    """Wrap ``solvers_for`` for a single model trained on all ``documents``."""
    problems = [TrainingProblem(lit(True), class_sizes, idf)]
    with solvers_for(
        documents, sum(class_sizes.values()), features, problems, tasks
    ) as (solver,):
        yield solver
