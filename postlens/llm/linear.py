"""Logistic regression on a small labelled sample with sparse features."""

from dataclasses import dataclass

import numpy as np

from postlens.llm.arrays import sigmoid


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_indices, counts = np.unique(rows * shape[1] + columns, return_counts=True)
        return cls(*np.divmod(flat_indices, max(shape[1], 1)), counts, shape)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def subset(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        shape = (int(row_mask.sum()), self.shape[1])
        return SparseRows(
            rows, self.columns[entry_mask], self.values[entry_mask], shape
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the stored values replaced, dropping entries that become zero."""
        is_nonzero = values != 0
        return SparseRows(
            self.rows[is_nonzero],
            self.columns[is_nonzero],
            values[is_nonzero],
            self.shape,
        )


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    target: np.ndarray,
    l1: float = 0.7,
    l2: float = 0.3,
    steps: int = 600,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic regression and return the sparse weights, dense weights and intercept.

    Features must be non-negative, and their weights are constrained to be non-negative. Uses an
    elastic net penalty and accelerated projected gradient descent. Each weight gets its own step
    size from a diagonal bound on the loss curvature, so rare features converge as fast as common
    ones.
    """
    n_sparse = sparse.shape[1]
    dense_columns = np.vstack([dense.T, np.ones(len(target))]).copy(order="C")

    def dot(weights: np.ndarray) -> np.ndarray:
        return sparse.dot(weights[:n_sparse]) + np.einsum(
            "i,ij->j", weights[n_sparse:], dense_columns
        )

    def column_sums(row_weights: np.ndarray) -> np.ndarray:
        dense_sums = np.einsum("ij,j->i", dense_columns, row_weights)
        return np.concatenate([sparse.column_sums(row_weights), dense_sums])

    weights = lookahead = np.zeros(n_sparse + len(dense_columns))
    penalty_mask = np.arange(len(weights)) < len(weights) - 1
    lower_bounds = np.where(penalty_mask, 0, -np.inf)
    curvature = column_sums(dot(np.ones(len(weights)))) / 4 + l2
    for step in range(steps):
        gradient = column_sums(sigmoid(dot(lookahead)) - target) + penalty_mask * (
            l1 + l2 * lookahead
        )
        new_weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:n_sparse], weights[n_sparse:-1], float(weights[-1])
