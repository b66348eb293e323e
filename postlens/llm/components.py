"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
)

from postlens.llm.runtime import coalesce_batches, prepare_workers
from postlens.llm.skew import skew_join
from postlens.workspace import store


def connected_components(edges: DataFrame, chunk_bytes: int = 16 * 2**20) -> DataFrame:
    """Return ``node, component`` for every node connected to a smaller node by some path.

    ``edges`` has two integer or two string columns. Direction, duplicates, self-loops and nulls are
    ignored. ``component`` is the smallest node in the component, which has no output row itself.

    Edges point from a node to a smaller parent. Each iteration applies pointer jumping, which
    halves long chains, and contracts each task's edges locally, ``chunk_bytes`` at a time. Edges
    are partitioned by their larger endpoint, so a huge component never ends up in one partition.
    Every iteration is materialized, so losing an executor costs at most part of one iteration.
    """
    prepare_workers(edges.sparkSession)
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    links = valid_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    contract = partial(_contract_edges, chunk_bytes)
    links = links.mapInArrow(contract, links.schema)
    while True:
        partitioned = links.repartition("node").sortWithinPartitions("node")
        links = store(partitioned.mapInArrow(contract, links.schema), "links")
        unconverged = store(_find_unconverged_nodes(links), "unsettled")
        if unconverged.isEmpty():
            return links.withColumnRenamed("parent", "component")
        links = skew_join(links, unconverged, "parent", "node", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a zero-indexed in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or with both a parent and children.

    The graph is a star forest once none remain. Rows are keyed by ``parent`` for joining to the
    children's edges, and ``size`` is the number of children.
    """
    parent_edges = links.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    endpoints = parent_edges.unionByName(
        links.select("parent"), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("parent").agg(
        F.min("grandparent").alias("grandparent"),
        count("grandparent").alias("n_parents"),
        count_if(isnull("grandparent")).alias("size"),
    )
    return node_stats.filter("n_parents > 1 OR (n_parents = 1 AND size > 0)")


def _contract_edges(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into a star forest with the same connectivity.

    The largest node's edge is carried over to the next chunk, so with sorted input every node
    ends up with a single parent regardless of chunk boundaries.
    """
    carryover = []
    for chunk in coalesce_batches(batches, chunk_bytes):
        parts = [*carryover, chunk]
        endpoints = pa.concat_arrays(
            [part[column] for column in ("node", "parent") for part in parts]
        )
        nodes = endpoints.unique().sort()
        node_indices = pc.index_in(endpoints, nodes).to_numpy().astype(np.int64)
        roots = local_connected_components(len(nodes), *np.split(node_indices, 2))
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        parents = nodes.take(roots[children])
        star_edges = pa.record_batch({"node": nodes.take(children), "parent": parents})
        carryover = [star_edges[-1:]]
        yield star_edges[:-1]
    yield from carryover
