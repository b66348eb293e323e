"""Tests for fitting logistic regression with Newton's method on synthetic dense vectors."""

import numpy as np
import pyarrow as pa
import pytest

from postlens.ml import newton
from postlens.ml.encodings import Classifier
from postlens.ml.fitting import LogisticTrainer, Grid
from tests import brute_force

N_ROWS, SIZE = 6000, 24


@pytest.fixture(scope="module")
def problem(spark):
    """Return correlated features (the first is constant), labels and a DataFrame of both."""
    rng = np.random.default_rng(0)
    latent_factors = rng.normal(size=(N_ROWS, 4))
    features = (np.tanh(latent_factors @ rng.normal(size=(4, SIZE))) + 50).astype(
        np.float32
    )
    features[:, 0] = 0.1
    labels = (latent_factors[:, 0] + rng.normal(size=N_ROWS) > 0.5).astype(np.int32)
    df = spark.createDataFrame(pa.table({"encoding": list(features), "label": labels}))
    return features.astype(np.float64), labels, df.repartition(3)


def minimum_objective(features, labels, reg_param: float) -> float:
    optimum = brute_force.newton_fit(features, labels, reg_param)
    return brute_force.objective(features, labels, reg_param, *optimum)


def test_all_reg_params_converge_in_few_shared_scans(spark, problem):
    features, labels, df = problem
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    grid = Grid()
    trainer = LogisticTrainer(df.mapInArrow(count_rows, df.schema), SIZE)
    for reg_param, fits in zip(grid.reg_params, trainer.fit_grid(grid), strict=True):
        fit, higher_max_iter_fit = fits.values()
        weights = np.array(fit.classifier.coefficients)
        objective_args = features, labels, reg_param, fit.classifier.intercept, weights
        assert fit.objective == pytest.approx(
            brute_force.objective(*objective_args), rel=1e-9
        )
        assert fit.objective == pytest.approx(
            minimum_objective(features, labels, reg_param), rel=1e-8
        )
        assert weights[0] == 0 and higher_max_iter_fit is fit
    assert rows_read.value <= 12 * N_ROWS


def test_dense_fit_converges_quickly_and_respects_max_iter(problem):
    fits = LogisticTrainer(problem[2], SIZE).fit_each_limit(0.001, [1, 500])
    assert fits[1].iterations == 1 and fits[500].iterations < 10
    assert fits[1].objective > fits[500].objective


def test_solver_backtracks_when_steps_overshoot(problem):
    features, labels, df = problem
    poor_initial_guess = Classifier(3.0, (0.0,) * SIZE)
    (fit,) = newton.solve(df, N_ROWS, [0.1], 100, poor_initial_guess)
    assert fit.objective == pytest.approx(
        minimum_objective(features, labels, 0.1), rel=1e-8
    )
