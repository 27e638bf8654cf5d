"""Train class-balanced, L2-regularised logistic regression with Spark ML, or with ``solver`` for large datasets."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
)

from luresift.model.features import FeatureExpressions
from luresift.model.scoring import INTERCEPT, BroadcastModel, Model
from luresift.model.solver import (
    SoftplusLoss,
    TrainingProblem,
    Solution,
    Solver,
    minimise_jointly,
    solver_for,
    solvers_for,
)
from luresift.model.vocabulary import TERM_LIMITS, fit_vocabularies, merge_vocabularies
from luresift.operators.splits import balanced_weight, require_min_class_size
from luresift.runtime import run_concurrently

_log = logging.getLogger(__name__)

# Inverse regularisation strength: the weight of the total loss relative to the L2 penalty, |coef|^2 / 2.
DEFAULT_C = 2.0
MAX_ITERATIONS = 1000

# Log a warning if the relative duality gap of a fit exceeds this threshold.
MAX_EXCESS = 0.001

# Each iteration is a Spark job; below the minimum, task startup overhead exceeds the compute time.
# Features take about 3 kB per row (20x the text size); the maximum is what one core can cache.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 150_000

# Large datasets are trained on packed rows of about 0.6 kB each; the maximum is what one core can cache.
_LARGE_SET_ROWS = 50_000
_MAX_PACKED_ROWS_PER_TASK = 1_000_000

# Fit a heavily smoothed hinge loss first to warm-start the sharper one.
_HINGE_SHARPNESS = (8, 64)

# The hinge gradient barely shrinks near the minimum, so stop when a step's relative improvement falls below this.
_HINGE_MIN_GAIN = 0.001

# Settings for the synthetic preconditioning row: its fraction of the total weight, the variance it adds to
# each feature, and the row count at which that variance halves. Like the penalty, it decays with dataset size.
_LEVELLING_SHARE = 1e-30
_LEVELLING_VARIANCE = 0.01
_LEVELLING_HALVES_AT = 100_000


@dataclass(frozen=True)
class TrainingSet:
    """Training documents with a vocabulary and class counts computed only from those documents."""

    documents: DataFrame
    vocabulary: pa.Table
    class_sizes: Mapping[int, int]

    @property
    def n_rows(self) -> int:
        """The number of documents, which is also the sum of their balanced weights."""
        return sum(self.class_sizes.values())

    @property
    def fits_at_once(self) -> int:
        """The number of models of this size to fit concurrently, since one small fit leaves most cores idle."""
        if self.is_large:
            return max(1, self._cores * _MAX_PACKED_ROWS_PER_TASK // self.n_rows)
        return self.examples_at_once

    @property
    def examples_at_once(self) -> int:
        """The number of ``examples`` DataFrames of this size that the cluster can cache at once."""
        return max(1, self._cores * _MAX_ROWS_PER_TASK // self.n_rows)

    @property
    def is_large(self) -> bool:
        """Whether Spark ML would take too many iterations and too much memory for the logistic model."""
        return self.n_rows > _LARGE_SET_ROWS

    @property
    def _cores(self) -> int:
        return self.documents.sparkSession.sparkContext.defaultParallelism

    @property
    def tasks(self) -> int:
        """The number of partitions to use for training."""
        parallelism = min(self._cores, math.ceil(self.n_rows / _MIN_ROWS_PER_TASK))
        return max(parallelism, math.ceil(self.n_rows / _MAX_ROWS_PER_TASK))

    @cached_property
    def features(self) -> FeatureExpressions:
        """Feature expressions that apply this vocabulary to any cleaned text."""
        return FeatureExpressions(self.documents.sparkSession, self.vocabulary)

    def as_examples(self, documents: DataFrame) -> DataFrame:
        """Convert a subset of the documents to ``(label, weight, features)`` rows for Spark ML."""
        weight = balanced_weight(self.class_sizes)
        vector = self.features.ml_vector()
        return documents.select(
            "label", weight.alias("weight"), vector.alias("features")
        )

    @contextmanager
    def examples(self) -> Iterator[DataFrame]:
        """Yield all documents as training examples, cached until the context exits."""
        documents = (
            self.documents.repartition(self.tasks)
            if self.tasks > self._cores
            else self.documents
        )
        cached_examples = self.as_examples(documents).persist()
        try:
            # Populate the cache using all cores before coalescing to the solver's partition count.
            cached_examples.count()
            yield cached_examples.coalesce(self.tasks)
        finally:
            cached_examples.unpersist()

    def levelled(self, examples: DataFrame) -> DataFrame:
        """Append a preconditioning row that roughly equalises feature variances without affecting the loss.

        Spark's linear solvers divide each feature by its standard deviation even with
        ``standardization=False`` and compensate in the penalty. TF-IDF variances span many orders
        of magnitude, so the problem becomes ill-conditioned and takes six to eight times as many
        iterations. One row with very large values and near-zero weight equalises the scaling
        factors. Its loss is at the limit of double precision, so the optimum is unchanged.
        """
        variance = _LEVELLING_VARIANCE / (1 + self.n_rows / _LEVELLING_HALVES_AT)
        # Adding the id (always 0) prevents the optimiser from constant-folding the vector into the plan.
        value = col("id") + math.sqrt(variance / _LEVELLING_SHARE)
        preconditioning_row = examples.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("label"),
            lit(_LEVELLING_SHARE * self.n_rows).alias("weight"),
            array_to_vector(array_repeat(value, self.features.dimensions)).alias(
                "features"
            ),
        )
        return examples.unionByName(preconditioning_row).coalesce(self.tasks)

    def fit_logistic(
        self,
        examples: DataFrame,
        c: float = DEFAULT_C,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Model:
        """Minimise ``|coef|^2 / 2 + c * sum(weight * loss)``, with an unpenalised intercept."""
        # Spark minimises the mean loss. Suboptimality is bounded by the squared gradient norm divided by
        # twice the penalty, so this tolerance gives the same accuracy for any dataset size.
        penalty = 1 / (c * self.n_rows)
        lr_model = LogisticRegression(
            regParam=penalty,
            tol=0.01 * math.sqrt(penalty),
            maxIter=max_iterations,
            standardization=False,
            weightCol="weight",
        ).fit(self.levelled(examples))
        if lr_model.summary.totalIterations >= max_iterations:
            _log.warning(
                "Training stopped at the limit of %d iterations before converging.",
                max_iterations,
            )
        if (
            duality_gap := compute_relative_duality_gap(lr_model, examples, c)
        ) > MAX_EXCESS:
            _log.warning(
                "The fit may be up to %.2f%% above the minimum of its objective.",
                100 * duality_gap,
            )
        return self._model(
            lr_model.coefficients.toArray()[: len(self.vocabulary)], lr_model.intercept
        )

    def fit(self, c: float = DEFAULT_C) -> Model:
        """Fit a logistic regression model on this training set."""
        return self.fit_each([c])[0]

    def fit_each(
        self, c_values: Sequence[float], max_iterations: int = MAX_ITERATIONS
    ) -> list[Model]:
        """Fit a logistic model for each of ``c_values``, computing the features only once."""
        if self.is_large:
            with self.solver() as solver:
                return self.fit_packed(solver, c_values, max_iterations)
        with self.examples() as examples:
            fit_jobs = [
                partial(self.fit_logistic, examples, c, max_iterations)
                for c in c_values
            ]
            return run_concurrently(
                self.documents.sparkSession, fit_jobs, self.fits_at_once
            )

    def solver(self) -> AbstractContextManager[Solver]:
        """Return a context manager that yields a solver for the packed documents."""
        n_partitions = _choose_partition_count(self.documents, self.n_rows)
        return solver_for(
            self.documents,
            self.features,
            self.vocabulary["idf"].to_numpy(),
            self.class_sizes,
            n_partitions,
        )

    def fit_packed(
        self,
        solver: Solver,
        c_values: Sequence[float] = (DEFAULT_C,),
        max_iterations: int = MAX_ITERATIONS,
    ) -> list[Model]:
        """Fit a logistic model for each of ``c_values``, warm-starting from the previous solution."""
        solution, models = None, []
        for c in c_values:
            solution = solver.minimise(c, max_iterations, solution)
            models.append(self.logistic_model(solution, c, max_iterations))
        return models

    def logistic_model(
        self, solution: Solution, c: float, max_iterations: int
    ) -> Model:
        """Build a model from ``solution``, logging a warning if the solver did not converge."""
        _log.debug(
            "Fitted %d rows with C = %g in %d iterations.",
            self.n_rows,
            c,
            solution.iterations,
        )
        if solution.iterations >= max_iterations:
            _log.warning(
                "Training stopped at the limit of %d iterations before converging.",
                max_iterations,
            )
        elif not solution.converged:
            _log.warning(
                "Training could not lower its objective any further before converging."
            )
        return self._model(solution.coefficients, solution.intercept)

    def fit_svm(self, solver: Solver, max_iterations: int) -> Model:
        """Minimise ``|coef|^2 / 2 + sum(weight * hinge)``. The model's scores are not probabilities."""
        solution = None
        for sharpness in _HINGE_SHARPNESS:
            hinge_solver = replace(solver, loss=SoftplusLoss(sharpness, margin=1))
            solution = hinge_solver.minimise(
                1, max_iterations, solution, _HINGE_MIN_GAIN
            )
            _log.debug(
                "Fitted the linear SVM at sharpness %d in %d iterations.",
                sharpness,
                solution.iterations,
            )
        if not solution.converged:
            _log.warning(
                "The linear SVM stopped after %d iterations before converging.",
                solution.iterations,
            )
        return self._model(solution.coefficients, solution.intercept)

    def _model(self, coefficients: np.ndarray, intercept: float) -> Model:
        terms = self.vocabulary.select(["block", "term", "idf"]).append_column(
            "coef", pa.array(coefficients)
        )
        table = pa.concat_tables(
            [
                terms,
                pa.table([[INTERCEPT], [""], [1.0], [intercept]], schema=terms.schema),
            ]
        )
        indexed_table = table.add_column(0, "feature_id", pa.array(range(len(table))))
        return BroadcastModel(self.documents.sparkSession, indexed_table)


def _choose_partition_count(documents: DataFrame, n_rows: int) -> int:
    """Choose a partition count, preferring a multiple of the core count since each pass waits for its last task."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (cores * _MAX_PACKED_ROWS_PER_TASK))
    return min(n_waves * cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))


def compute_relative_duality_gap(
    model: LogisticRegressionModel, examples: DataFrame, c: float
) -> float:
    """Compute the relative duality gap, an upper bound on the true objective's suboptimality, in one pass.

    The dual point is each row's probability of the wrong class, scaled so that both classes contribute equally
    to the intercept gradient. Entropy is concave, so scaling it by the same class factor keeps the bound valid.
    """
    margin = vector_to_array(col("rawPrediction"))[col("label").cast("int")]
    weight = c * col("weight")
    error_prob = 1 / (1 + exp(margin))
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    sums = [
        F.sum(weight * term) for term in (loss, loss + error_prob * margin, error_prob)
    ]
    by_class = (
        model.transform(examples)
        .groupBy("label")
        .agg(*sums, Summarizer.sum(col("features"), weight * error_prob))
    )
    _, losses, entropies, dual_sums, feature_sums = zip(
        *by_class.collect(), strict=True
    )
    scales = min(dual_sums) / np.array(dual_sums)
    implied_coefs = (
        scales[0] * feature_sums[0].toArray() - scales[1] * feature_sums[1].toArray()
    )
    return 1 - (scales @ entropies - implied_coefs @ implied_coefs / 2) / (
        sum(losses) + model.coefficients.norm(2) ** 2 / 2
    )


def build_training_sets(
    documents: DataFrame,
    subsets: Sequence[Column],
    limits: Mapping[str, int] = TERM_LIMITS,
) -> list[TrainingSet]:
    """Build one training set per filter on the output of ``prepare_documents``. Each must contain both classes."""
    count_exprs = (count_if(subset) for subset in subsets)
    counts_by_label = dict(
        documents.groupBy("label").agg(array(*count_exprs)).collect()
    )
    sizes = [
        {label: counts[i] for label, counts in counts_by_label.items()}
        for i in range(len(subsets))
    ]
    for class_sizes in sizes:
        require_min_class_size(class_sizes, at_least=1)
    vocabularies = fit_vocabularies(
        documents,
        subsets,
        [sum(class_counts.values()) for class_counts in sizes],
        limits,
    )
    return list(map(TrainingSet, map(documents.where, subsets), vocabularies, sizes))


def fit_models(
    documents: DataFrame, subsets: Sequence[Column], c: float = DEFAULT_C
) -> list[Model]:
    """Fit the features and classifier on each subset, with no leakage from rows outside it.

    Large sets are fitted jointly, so a document shared by several is shuffled, packed and cached only once.
    """
    spark = documents.sparkSession
    datasets = build_training_sets(documents, subsets)
    if not any(dataset.is_large for dataset in datasets):
        return run_concurrently(
            spark,
            [partial(dataset.fit, c) for dataset in datasets],
            datasets[0].fits_at_once,
        )
    terms, term_indices = merge_vocabularies(
        [dataset.vocabulary for dataset in datasets]
    )
    problems = [
        TrainingProblem(
            subset,
            dataset.class_sizes,
            np.bincount(indices, dataset.vocabulary["idf"], len(terms)).astype(float),
        )
        for subset, dataset, indices in zip(
            subsets, datasets, term_indices, strict=True
        )
    ]
    train_docs = documents.filter(reduce(or_, subsets))
    n_rows = train_docs.count()
    with solvers_for(
        train_docs,
        n_rows,
        FeatureExpressions(spark, terms),
        problems,
        _choose_partition_count(train_docs, n_rows),
    ) as solvers:
        solutions = minimise_jointly(solvers, c, MAX_ITERATIONS)
    return [
        dataset.logistic_model(
            solution._replace(coefficients=solution.coefficients[indices]),
            c,
            MAX_ITERATIONS,
        )
        for dataset, solution, indices in zip(
            datasets, solutions, term_indices, strict=True
        )
    ]


def fit_model(
    documents: DataFrame, c: float = DEFAULT_C, limits: Mapping[str, int] = TERM_LIMITS
) -> Model:
    """Fit the features and classifier on all ``documents``."""
    return build_training_sets(documents, [lit(True)], limits)[0].fit(c)
