"""Near-duplicate embedding detection using sorted random projections (Charikar, 2002).

Each pass sorts the vectors by the concatenated sign bits of random projections, which places
vectors with a small angular distance close together, and compares each with a sliding window of
its successors. If a run of vectors with the same prefix exceeds the window, the rest of the run is
compared too, in tiles of bounded size. The window therefore drops no links in dense regions, and
recall does not depend on the data distribution.

Pairs are never materialized. Each vector carries its rank windows from earlier passes, so a tile
can skip pairs already compared, count the new links, and emit only counts and a spanning forest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from postlens.llm import arrays
from postlens.llm.components import connected_components, local_connected_components
from postlens.llm.embeddings import is_finite
from postlens.llm.runtime import map_batches
from postlens.llm.skew import group_size, skew_join
from postlens.operators.ordering import with_running_totals
from postlens.workspace import get_shuffle_partitions, store

_KEY_BITS = 48
_WINDOWS_PER_BLOCK = 8
_STRIPE_ROWS = 128
_TILE_KEY_COLUMNS = ("pass", "from_block", "to_block")


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 512,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Group near duplicates, returning ``vec_id, n_links, component_id, kept`` for each row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. ``component_id`` is the smallest id in the connected component. Enough
    passes are run to find a pair exactly at the threshold with probability ``recall``. More similar
    pairs have higher recall, and identical vectors are always found.

    A row has no links if its id is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. A row with a null id gets a null component and is kept. Shorter
    vectors are zero-padded. Duplicate rows link to each other, and rows that share an id and have
    links belong to the same component. Other columns are ignored.
    """
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    rows = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid & isnotnull("vec_id"), col("embedding")).alias("vector"),
    )
    distinct = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), group_size())
    )
    vectors = store(
        distinct.withColumn("number", monotonically_increasing_id()), "vectors"
    )
    n_vectors, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    prefix_bits, n_passes = plan_passes(n_vectors, threshold, window, recall)

    rank_windows = _compute_rank_windows(
        _compute_sort_keys(vectors, n_dims, n_passes, seed), prefix_bits, window
    )
    tiles = _replicate_to_tiles(
        vectors.join(rank_windows, "number"), window * _WINDOWS_PER_BLOCK
    )
    links = store(_compare_within_tiles(tiles, n_dims, threshold), "links")
    components = connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )

    link_counts = links.groupBy("number").agg(F.sum("n_links").alias("n_links"))
    joined = vectors.join(link_counts, "number", "left").join(
        components, "vec_id", "left"
    )
    linked_vectors = joined.selectExpr(
        "vector",
        "size",
        "coalesce(n_links, 0) + size - 1 AS n_links",
        "coalesce(component, vec_id) AS component",
    ).filter("n_links > 0")
    return skew_join(
        rows, store(linked_vectors, "linked"), "vector", "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def plan_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> tuple[int, int]:
    """Return the prefix length for roughly window-sized runs and the pass count for ``recall``."""
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window above 0"
        )
    prefix_bits = math.ceil(math.log2(max(n_vectors / window, 1)))
    if not prefix_bits:
        return 0, 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _compute_sort_keys(
    vectors: DataFrame, n_dims: int, n_passes: int, seed: int
) -> DataFrame:
    def project_batch(batch: pa.RecordBatch) -> dict:
        rng = np.random.default_rng(seed)
        matrix = _to_scaled_matrix(batch["vector"], n_dims)
        signs = (
            matrix @ rng.normal(size=(n_dims, _KEY_BITS)) > 0 for _ in range(n_passes)
        )
        keys = [bits @ (1 << np.arange(_KEY_BITS)) for bits in signs]
        id_columns = {name: batch[name] for name in ("number", "vec_id")}
        return id_columns | {"keys": arrays.matrix_rows(np.column_stack(keys))}

    keyed = map_batches(
        vectors, project_batch, "number long, vec_id long, keys array<long>"
    )
    exploded_keys = posexplode("keys").alias("pass", "key")
    return store(keyed.select("number", "vec_id", exploded_keys), "keys")


def _compute_rank_windows(keys: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Compute each vector's ``rank`` and comparison range (``first`` to ``last``) per pass."""
    numbered = with_running_totals(
        keys.withColumn("one", lit(1)), ["pass"], ["key", "vec_id"], ["one"]
    )
    run_expr = f"shiftleft(bigint(pass), {prefix_bits}) + shiftright(key, {_KEY_BITS - prefix_bits})"
    ranked = numbered.selectExpr(
        "number", "pass", "one_running AS rank", f"{run_expr} AS run"
    )
    ranks = store(ranked, "ranks")
    runs = ranks.groupBy("run").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last"), group_size()
    )
    oversized_runs = store(runs.filter(col("size") > window), "runs")
    rank_window = struct(
        "pass",
        "rank",
        greatest(least(col("rank") - window, "first"), lit(1)).alias("first"),
        greatest(col("rank") + window, "last").alias("last"),
    )
    with_run_bounds = skew_join(ranks, oversized_runs, "run", "rank", "left")
    return with_run_bounds.groupBy("number").agg(
        sort_array(collect_list(rank_window)).alias("places")
    )


def _replicate_to_tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to the tiles pairing its rank block with each block in its window."""

    def block_index(rank_field: str) -> Column:
        return expr(f"place.{rank_field} div {block_rows}")

    def slice_through_current_pass(field: str) -> Column:
        return F.slice(f"places.{field}", 1, col("place.pass") + 1)

    per_pass = vectors.withColumn("place", explode("places"))
    replicated = per_pass.withColumn(
        "met", explode(sequence(block_index("first"), block_index("last")))
    )
    return replicated.select(
        "place.pass",
        least(block_index("rank"), "met").alias("from_block"),
        greatest(block_index("rank"), "met").alias("to_block"),
        block_index("rank").alias("block"),
        "place.rank",
        slice_through_current_pass("rank").alias("ranks"),
        slice_through_current_pass("last").alias("lasts"),
        "number",
        "vec_id",
        "size",
        "vector",
    )


def _compare_within_tiles(tiles: DataFrame, n_dims: int, threshold: float) -> DataFrame:
    """Return each linked vector's new link count (including duplicates) and ``root`` per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        copy_counts = tile["size"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for src, dst in _find_new_edges(tile, n_dims, threshold):
            np.add.at(n_links, src, copy_counts[dst])
            np.add.at(n_links, dst, copy_counts[src])
            roots = local_connected_components(len(tile), roots[src], roots[dst])[roots]
        id_columns = {name: tile[name] for name in ("number", "vec_id")}
        result = pa.table(
            id_columns | {"root": tile["vec_id"].take(roots), "n_links": n_links}
        )
        return result.filter(n_links > 0)

    grouped_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY_COLUMNS
    ).groupBy(*_TILE_KEY_COLUMNS)
    return grouped_tiles.applyInArrow(
        compare_tile, "number long, vec_id long, root long, n_links long"
    )


def _find_new_edges(
    tile: pa.Table, n_dims: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of similar pairs that are compared for the first time in this pass."""
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks(), n_dims)
    norms = np.linalg.norm(matrix, axis=1)
    ranks = arrays.as_matrix(tile["ranks"]).T
    window_ends = arrays.as_matrix(tile["lasts"]).T
    blocks = tile["block"].to_numpy()
    from_end = blocks.searchsorted(tile["from_block"][0].as_py(), "right")
    to_start = blocks.searchsorted(tile["to_block"][0].as_py())
    for start in range(0, from_end, _STRIPE_ROWS):
        src_rows = slice(start, min(start + _STRIPE_ROWS, from_end))
        dst_rows = slice(
            max(start, to_start),
            ranks[-1].searchsorted(window_ends[-1, src_rows].max(), "right"),
        )
        cosines = (
            matrix[src_rows]
            @ matrix[dst_rows].T
            / np.outer(norms[src_rows], norms[dst_rows])
        )
        src, dst = np.nonzero(cosines >= threshold)
        src = src + src_rows.start
        dst = dst + dst_rows.start
        is_new = (src < dst) & (ranks[-1, dst] <= window_ends[-1, src])
        for rank, window_end in zip(ranks[:-1], window_ends[:-1]):
            src, dst = src[is_new], dst[is_new]
            is_new = (rank[dst] > window_end[src]) | (rank[src] > window_end[dst])
        yield src[is_new], dst[is_new]


def _to_scaled_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Zero-pad vectors to ``n_dims`` and scale each by a power of two so squares can't overflow."""
    values, offsets = arrays.flatten(vectors)
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
