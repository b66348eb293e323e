"""L2-regularised logistic regression for large dense datasets, using Newton's method.

Embedding features are strongly correlated, so a first-order solver needs hundreds of passes over
cached data. Newton's method also aggregates the Hessian. It converges to the same optimum in a few
passes, shared by all regularisation parameters, without caching.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlens.ml.encodings import ENCODING, Classifier

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 2048
_MAX_TASK_ROWS = 250_000
_SUMS_PER_PART = 2**15

SummaryFunction = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


@dataclass(frozen=True)
class Solution:
    """Fitted weights, objective value and iteration count for one regularisation parameter."""

    intercept: float
    coefficients: tuple[float, ...]
    objective: float
    iterations: int


@dataclass
class _SearchState:
    """Best ``point`` so far and next ``step`` for one ``reg_param``, with the intercept last."""

    reg_param: float
    point: np.ndarray
    step: np.ndarray | float = 0.0
    objective: float = math.inf
    expected_gain: float = math.inf
    iterations: int = -1

    def advance(self, means: np.ndarray) -> None:
        """Accept the step if it lowers the objective; otherwise halve it.

        ``means`` is the `_compute_derivatives` output at ``point + step``, averaged over all rows.
        """
        trial_point = self.point + self.step
        n_params = len(self.point)
        penalty = np.append(np.full(n_params - 1, self.reg_param), 0)
        objective = float(means[0] + penalty @ trial_point**2 / 2)
        if not objective < self.objective:
            self.step, self.expected_gain = self.step / 2, self.expected_gain / 2
            return
        gradient = means[1 : n_params + 1] + penalty * trial_point
        hessian = means[n_params + 1 :].reshape(n_params, n_params) + np.diag(penalty)
        self.point, self.objective, self.iterations = (
            trial_point,
            objective,
            self.iterations + 1,
        )
        self.step = -np.linalg.solve(hessian, gradient)
        self.expected_gain = -gradient @ self.step / 2


def solve(
    examples: DataFrame,
    n_rows: int,
    reg_params: Sequence[float],
    max_iter: int,
    warm_start: Classifier | None = None,
    tolerance: float = 1e-10,
) -> list[Solution]:
    """Minimise MLlib's regularised loss to within ``tolerance`` for each of ``reg_params``.

    ``examples`` must have ``n_rows`` rows of ``encoding`` and ``label`` and contain both classes.
    ``reg_params`` must be positive. A ``warm_start`` near the optimum reduces the number of passes.
    """
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    examples = examples.select(ENCODING, col("label").cast("double"))
    # Shift by one of the examples so that a constant feature has exactly zero variance.
    origin = np.array(examples.first()[ENCODING], dtype=np.float64)
    examples = examples.coalesce(
        parallelism * math.ceil(n_rows / (parallelism * _MAX_TASK_ROWS))
    )
    moments = _sum_over_blocks(examples, partial(_compute_moments, origin)) / n_rows
    if not np.isfinite(moments).all():
        raise ValueError("examples must have a label and finite features")
    positive_rate, (shift, mean_square) = moments[0], np.split(moments[1:], 2)
    mean = origin + shift
    std = np.sqrt((mean_square - shift**2) * n_rows / (n_rows - 1))
    scale = np.divide(1, std, out=np.zeros_like(mean), where=std > 0)

    if warm_start is None:
        point = np.append(
            np.zeros_like(mean), math.log(positive_rate / (1 - positive_rate))
        )
    else:
        weights = np.array(warm_start.coefficients)
        point = np.append(weights * std, warm_start.intercept + weights @ mean)
    active = states = [_SearchState(reg_param, point) for reg_param in reg_params]
    while active:
        trial_points = [state.point + state.step for state in active]
        means = (
            _sum_over_blocks(
                examples, partial(_compute_derivatives, mean, scale, trial_points)
            )
            / n_rows
        )
        for state, state_means in zip(active, np.split(means, len(active))):
            state.advance(state_means)
        active = [
            s for s in active if s.expected_gain > tolerance and s.iterations < max_iter
        ]

    def to_unscaled_solution(state: _SearchState) -> Solution:
        weights = state.point[:-1] * scale
        intercept = float(state.point[-1] - weights @ mean)
        return Solution(
            intercept, tuple(weights.tolist()), state.objective, state.iterations
        )

    return [to_unscaled_solution(state) for state in states]


def _compute_moments(
    origin: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    shifted = values - origin
    return [labels.sum(keepdims=True), shifted.sum(axis=0), (shifted**2).sum(axis=0)]


def _compute_derivatives(
    mean: np.ndarray,
    scale: np.ndarray,
    points: Sequence[np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Compute a block's loss, gradient and Hessian at each point, using standardised features."""
    features = np.ones((len(values), len(mean) + 1))
    np.subtract(values, mean, out=features[:, :-1])
    features[:, :-1] *= scale
    weighted, sums = np.empty_like(features), []
    for point in points:
        margin = features @ point
        loss_if_0 = np.logaddexp(0, margin)
        loss_if_1 = np.logaddexp(0, -margin)
        loss = np.where(labels == 1, loss_if_1, loss_if_0).sum(keepdims=True)
        np.multiply(
            features, np.exp(-(loss_if_0 + loss_if_1) / 2)[:, None], out=weighted
        )
        sums += [
            loss,
            (np.exp(-loss_if_1) - labels) @ features,
            (weighted.T @ weighted).ravel(),
        ]
    return sums


def _sum_over_blocks(examples: DataFrame, summary_fn: SummaryFunction) -> np.ndarray:
    """Sum ``summary_fn`` over all blocks of examples, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for batch in batches:
            for offset in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(offset, _BLOCK_ROWS)
                values = block[ENCODING].flatten().to_numpy(zero_copy_only=False)
                labels = block["label"].to_numpy(zero_copy_only=False)
                block_sums = summary_fn(values.reshape(len(block), -1), labels)
                for total, block_sum in zip(totals, block_sums):
                    total += block_sum
                totals = totals or block_sums
        if totals:
            flat_totals = np.concatenate(totals)
            offsets = range(0, len(flat_totals), _SUMS_PER_PART)
            parts = [
                flat_totals[offset : offset + _SUMS_PER_PART].tobytes()
                for offset in offsets
            ]
            yield pa.record_batch({"start": offsets, "sums": parts})

    def merge_sums(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer()) for part in parts["sums"])
        return pa.table({"start": parts["start"][:1], "sums": [total.tobytes()]})

    schema = "start bigint, sums binary"
    parts = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_sums, schema)
    )
    return np.frombuffer(b"".join(part.sums for part in sorted(parts.collect())))
