"""Fit and tune logistic regression models on encoded, labelled examples.

Examples are read several times. Pass them through `postlens.workspace.materialize` first, so that
encodings are not recomputed for each fit or after an executor is lost.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, posexplode

from postlens.defaults import (
    FEATURE_SIZE,
    MAX_ITERS,
    REG_PARAMS,
    SEED,
    THRESHOLDS,
    VALIDATION_SHARE,
)
from postlens.functions.hashing import is_sampled
from postlens.ml import newton
from postlens.ml.encodings import (
    Classifier,
    feature_vector,
    is_sparse_encoding,
    margins,
)
from postlens.ml.metrics import exact_auc
from postlens.schemas import FLAGGED
from postlens.workspace import map_concurrently

# Every solver iteration is a Spark job. Below these rows per task, scheduling overhead dominates.
_MIN_SPARSE_ROWS, _MIN_DENSE_ROWS = 50_000, 5_000
# Newton's method stores the Hessian, which is quadratic in the number of features.
_MAX_NEWTON_FEATURES = 2048


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier, its regularised loss, and the number of solver iterations."""

    classifier: Classifier
    objective: float | None
    iterations: int


@dataclass(frozen=True)
class Grid:
    """The hyperparameter grid to search. Ties go to the values listed first.

    Each of the ``parallelism`` concurrent fits caches its own copy of the examples; lower it if
    the copies exceed cluster memory. Newton's method does not cache the examples.
    """

    reg_params: Sequence[float] = REG_PARAMS
    max_iters: Sequence[int] = MAX_ITERS
    thresholds: Sequence[float] = THRESHOLDS
    parallelism: int = 3


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its validation AUC (None if a class is missing)."""

    reg_param: float
    max_iter: int
    threshold: float
    auc: float | None


@dataclass(frozen=True)
class TuningResult:
    """All trials in grid order, the best trial, and its classifier refitted on all examples."""

    trials: list[Trial]
    best: Trial
    classifier: Classifier


class LogisticTrainer:
    """Fits L2-regularised logistic regressions on examples with ``encoding`` and ``label``.

    The penalty applies to standardised features and excludes the intercept. Dense datasets large
    enough for several tasks use Newton's method; all others use MLlib. Both reach the same optimum.
    """

    def __init__(self, examples: DataFrame, size: int = FEATURE_SIZE):
        counts = examples.agg(count("*"), count_if(col("label") == FLAGGED))
        self.n_rows, n_pos = counts.first()
        self.has_both_classes = 0 < n_pos < self.n_rows
        self._size = size
        rows_per_partition = (
            _MIN_SPARSE_ROWS if is_sparse_encoding(examples) else _MIN_DENSE_ROWS
        )
        n_partitions = max(math.ceil(self.n_rows / rows_per_partition), 1)
        features = feature_vector(examples, size).alias("features")
        self._examples = examples.select(features, "label").coalesce(n_partitions)
        self._encoded = examples
        self._many_dense = n_partitions > 1 and not is_sparse_encoding(examples)

    def fit(
        self,
        reg_param: float,
        max_iter: int = MAX_ITERS[0],
        threshold: float = 0.5,
        warm_start: Classifier | None = None,
    ) -> FitResult:
        """Fit until convergence or ``max_iter``. With no examples, every probability is 0.5.

        Newton's method starts from ``warm_start``, if given: a classifier fitted on similar data.
        """
        if self._suits_newton([reg_param]):
            return self._fit_by_newton([reg_param], max_iter, threshold, warm_start)[0]
        params = threshold, reg_param, max_iter
        if self.n_rows == 0:
            return FitResult(Classifier(0.0, (0.0,) * self._size, *params), None, 0)
        model = LogisticRegression(regParam=reg_param, maxIter=max_iter).fit(
            self._examples
        )
        coefficients = tuple(model.coefficients.toArray().tolist())
        losses = model.summary.objectiveHistory
        classifier = Classifier(model.intercept, coefficients, *params)
        return FitResult(classifier, losses[-1], len(losses) - 1)

    def fit_each_limit(
        self, reg_param: float, max_iters: Sequence[int]
    ) -> dict[int, FitResult]:
        """Return a fit for each iteration limit, reusing a converged fit for all higher limits."""
        fits, converged = {}, None
        for max_iter in sorted(max_iters):
            fits[max_iter] = converged or self.fit(reg_param, max_iter)
            if fits[max_iter].iterations < max_iter:
                converged = fits[max_iter]
        return fits

    def fit_grid(self, grid: Grid) -> list[dict[int, FitResult]]:
        """Return the fits for each ``reg_param`` in the grid, keyed by iteration limit."""
        if not self._suits_newton(grid.reg_params):
            return map_concurrently(
                self._examples.sparkSession,
                lambda reg_param: self.fit_each_limit(reg_param, grid.max_iters),
                grid.reg_params,
                grid.parallelism,
            )
        fits_by_limit, converged = {}, None
        for max_iter in sorted(grid.max_iters):
            fits_by_limit[max_iter] = converged or self._fit_by_newton(
                grid.reg_params, max_iter
            )
            if all(fit.iterations < max_iter for fit in fits_by_limit[max_iter]):
                converged = fits_by_limit[max_iter]
        return [dict(zip(fits_by_limit, fits)) for fits in zip(*fits_by_limit.values())]

    def _suits_newton(self, reg_params: Sequence[float]) -> bool:
        has_unique_optimum = self.has_both_classes and min(reg_params) > 0
        return (
            self._many_dense
            and has_unique_optimum
            and self._size <= _MAX_NEWTON_FEATURES
        )

    def _fit_by_newton(
        self,
        reg_params: Sequence[float],
        max_iter: int,
        threshold: float = 0.5,
        warm_start: Classifier | None = None,
    ) -> list[FitResult]:
        solutions = newton.solve(
            self._encoded, self.n_rows, reg_params, max_iter, warm_start
        )
        return [
            FitResult(
                Classifier(
                    solution.intercept,
                    solution.coefficients,
                    threshold,
                    reg_param,
                    max_iter,
                ),
                solution.objective,
                solution.iterations,
            )
            for reg_param, solution in zip(reg_params, solutions)
        ]


def tune(
    examples: DataFrame,
    key: str,
    size: int = FEATURE_SIZE,
    grid: Grid = Grid(),
    validation_share: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> TuningResult:
    """Select the hyperparameters with the best AUC on a validation set randomly split by ``key``.

    The threshold affects neither a fit nor its AUC, so the 18 default combinations need only three
    fits, which are then validated together in one scan.
    """
    is_validation = is_sampled(key, validation_share, "validation", seed)
    trainer = LogisticTrainer(examples.filter(~is_validation), size)
    fits_by_penalty = trainer.fit_grid(grid)
    candidates = {fit.classifier for fits in fits_by_penalty for fit in fits.values()}
    aucs = _validate(examples.filter(is_validation), list(candidates))
    trials = [
        Trial(reg_param, max_iter, threshold, aucs.get(fits[max_iter].classifier))
        for reg_param, fits in zip(grid.reg_params, fits_by_penalty)
        for max_iter in grid.max_iters
        for threshold in grid.thresholds
    ]
    best = max(trials, key=lambda trial: -1 if trial.auc is None else trial.auc)
    best_fit = fits_by_penalty[grid.reg_params.index(best.reg_param)][best.max_iter]
    warm_start = best_fit.classifier if trainer.has_both_classes else None
    final_fit = LogisticTrainer(examples, size).fit(
        best.reg_param, best.max_iter, best.threshold, warm_start
    )
    return TuningResult(trials, best, final_fit.classifier)


def _validate(
    examples: DataFrame, candidates: list[Classifier]
) -> dict[Classifier, float | None]:
    candidate_margins = posexplode(margins(examples, candidates)).alias(
        "candidate", "margin"
    )
    aucs = exact_auc(examples.select("label", candidate_margins), ["candidate"])
    return {candidates[row.candidate]: row.auc for row in aucs.collect()}
