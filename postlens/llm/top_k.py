"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size, so
neither side has to fit in memory. A task indexes one shard and runs one query block against it.
The per-shard top-k results are then merged for each query.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from postlens.llm import arrays
from postlens.llm.runtime import prepare_workers
from postlens.workspace import get_shuffle_partitions

_SEEDS_PER_RESULT = 8


def max_score_search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id, rank, id, score`` for each query's top ``k`` rows, or all if fewer exist.

    Both tables have an integer ``id`` and equal-length integer arrays ``terms`` and ``weights``.
    Weights may be negative. The score is the inner product, with ties broken by the smaller id.
    With ``exclude_self``, a query never matches the row with the same id.

    Rows with a null anywhere in these columns, or with mismatched array lengths, are dropped.
    Empty arrays score 0, and the weights of a repeated term are summed. Rows are deduplicated by
    id, deterministically by content. Other columns are ignored. Weights large enough to risk
    overflowing a 64-bit score raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    prepare_workers(spark)
    corpus = _deduplicate_by_id(corpus)
    queries = _deduplicate_by_id(queries)
    counts = {
        "shard": max(math.ceil(corpus.count() / shard_rows), 1),
        "block": max(math.ceil(queries.count() / block_rows), 1),
    }

    def group_by_tile(df: DataFrame, hash_col: str, fanout_col: str):
        hashed = df.withColumn(hash_col, pmod(F.hash("id"), lit(counts[hash_col])))
        replicated = hashed.withColumn(
            fanout_col, explode(sequence(lit(0), lit(counts[fanout_col] - 1)))
        )
        return replicated.repartition(get_shuffle_partitions(spark), *counts).groupBy(
            *counts
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(shard) and len(block):
            index = ShardIndex(*_flatten_sorted_by_id(shard))
            query_ids, terms, weights, offsets = _flatten_sorted_by_id(block)
            for query_id, start, end in zip(query_ids, offsets, offsets[1:]):
                excluded_id = query_id if exclude_self else None
                ids, scores = index.best(
                    terms[start:end], weights[start:end], k, excluded_id
                )
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])

    tiles = group_by_tile(corpus, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    hits = tiles.applyInArrow(search, "query_id long, id long, score long")
    # Spark pushes the rank limit down to each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


class Postings(NamedTuple):
    """A term's posting list: sorted ``rows`` (None if every row has the term) and their weights."""

    rows: np.ndarray | None
    weights: np.ndarray

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        scores[slice(None) if self.rows is None else self.rows] += (
            self.weights * query_weight
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights[rows]
        positions = arrays.find_sorted(self.rows, rows)
        return np.where(positions >= 0, self.weights[positions], 0)


class ShardIndex:
    """An inverted index over rows sorted by ``ids``, with each term's min and max weight."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ):
        self._ids = ids
        order = terms.argsort(kind="stable")
        terms = terms[order]
        rows = arrays.offsets_to_parent_indices(offsets)[order]
        is_new_term = np.diff(terms, prepend=terms[:1] - 1) != 0
        entry_starts = np.flatnonzero(is_new_term | (np.diff(rows, prepend=-1) != 0))
        self._rows = rows[entry_starts]
        self._weights = np.add.reduceat(weights[order], entry_starts)
        term_starts = np.flatnonzero(is_new_term[entry_starts])
        self._terms = terms[is_new_term]
        self._offsets = np.append(term_starts, len(entry_starts))
        # Include 0 in the range, since rows without a term have an implicit weight of 0.
        self._lowest = np.minimum(np.minimum.reduceat(self._weights, term_starts), 0)
        self._highest = np.maximum(np.maximum.reduceat(self._weights, term_starts), 0)

    def best(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of a query's top ``k`` rows, in descending score order.

        Terms are sorted by their maximum score contribution. Once the remaining terms cannot raise
        a score from 0 to the k-th best, they are non-essential: their posting lists are only
        probed for candidates that can still reach that threshold.
        """
        lists, suffix_bounds = self._by_falling_bound(terms, weights)
        eligible = np.flatnonzero(self._ids != excluded_id)
        scores = np.zeros(len(self._ids), np.int64)

        n_leading = np.count_nonzero(suffix_bounds > suffix_bounds[0] // 2)
        for postings, weight in lists[:n_leading]:
            postings.traverse(scores, weight)
        threshold = _compute_pruning_threshold(
            eligible, scores[eligible], lists[n_leading:], k
        )

        n_essential = max(np.count_nonzero(suffix_bounds[:-1] >= threshold), n_leading)
        for postings, weight in lists[n_leading:n_essential]:
            postings.traverse(scores, weight)

        rows, scores = eligible, scores[eligible]
        for (postings, weight), bound in zip(
            lists[n_essential:], suffix_bounds[n_essential:]
        ):
            competitive = np.flatnonzero(scores >= threshold - bound)
            rows = rows[competitive]
            scores = scores[competitive] + postings.probe(rows) * weight
        candidates = np.flatnonzero(scores >= threshold)
        top = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return self._ids[rows[top]], scores[top]

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return (postings, query weight) pairs by descending bound, and the bounds' suffix sums."""
        indices = arrays.find_sorted(self._terms, terms)
        is_active = (indices >= 0) & (weights != 0)
        indices = indices[is_active]
        q_weights = weights[is_active]
        lowest = self._lowest[indices]
        highest = self._highest[indices]
        if (
            np.abs(q_weights.astype(float)) @ np.maximum(highest, -lowest.astype(float))
            >= 2**62
        ):
            raise OverflowError("the weights are too large for 64-bit scores")
        upper_bounds = np.maximum(q_weights * lowest, q_weights * highest)
        order = np.argsort(-upper_bounds, kind="stable")
        lists = list(
            zip(map(self._postings, indices[order].tolist()), q_weights[order].tolist())
        )
        return lists, upper_bounds.sum() - arrays.lengths_to_offsets(
            upper_bounds[order]
        )

    def _postings(self, term_index: int) -> Postings:
        span = slice(self._offsets[term_index], self._offsets[term_index + 1])
        rows = self._rows[span]
        return Postings(
            None if len(rows) == len(self._ids) else rows, self._weights[span]
        )


def _compute_pruning_threshold(
    rows: np.ndarray, partials: np.ndarray, remaining: list, k: int
) -> int:
    """Return a lower bound on the k-th best score by fully scoring the top partial results."""
    if len(rows) < k:
        return np.iinfo(np.int64).min
    n_seeds = min(k * _SEEDS_PER_RESULT, len(rows))
    seed_indices = np.argpartition(partials, -n_seeds)[-n_seeds:]
    rows = rows[seed_indices]
    scores = partials[seed_indices]
    for postings, weight in remaining:
        scores += postings.probe(rows) * weight
    return int(np.sort(scores)[-k])


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one valid row per id. Map-side aggregation keeps duplicates from skewing a shard."""
    typed_df = df.selectExpr(
        "bigint(id) AS id",
        "cast(terms AS array<bigint>) AS terms",
        "cast(weights AS array<bigint>) AS weights",
    )
    no_nulls = forall(concat("terms", "weights"), lambda value: value.isNotNull())
    valid_df = typed_df.filter(
        isnotnull("id") & no_nulls & (size("terms") == size("weights"))
    )
    min_row = F.min(struct("terms", "weights")).alias("row")
    return valid_df.groupBy("id").agg(min_row).select("id", "row.*")


def _flatten_sorted_by_id(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Sort by id and return the ids, flattened terms and weights, and row offsets."""
    table = table.sort_by("id")
    terms, offsets = arrays.flatten(table["terms"].combine_chunks())
    weights, _ = arrays.flatten(table["weights"].combine_chunks())
    return table["id"].to_numpy(), terms, weights, offsets
