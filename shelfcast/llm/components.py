"""Connected components of an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.llm.rows import materialise

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 500_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node connected to it. Component roots are omitted.

    ``input_edges`` has the long columns ``node`` and ``other``; edges are undirected and may be duplicated. In each
    iteration, tasks reduce their own partition to star graphs, then a large-star and a small-star step (Kiveris et
    al., 2014) merge stars across partitions. Both steps are a min with partial aggregation plus a join that Spark can
    split, so no task needs all edges of a node. Every iteration is materialised to the shared directory.
    """
    oriented = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialise(oriented.where(col("node") != col("other")))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        stars = materialise(_build_local_stars(edges.coalesce(n_tasks), edges_per_task))
        if n_tasks == 1 or _are_disjoint_stars(stars):
            return stars.withColumnRenamed("other", "component")
        edges = materialise(_small_star(materialise(_large_star(stars))))


def with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to each row of ``nodes``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = materialise(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    return labelled.join(
        materialise(labelled.groupBy("component").agg(*aggregates)), "component"
    )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    ids, indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots = union_roots(np.arange(len(ids)), indices[: len(src)], indices[len(src) :])
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return ids[non_roots], ids[roots[non_roots]]


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging each ``left[i]`` with ``right[i]``. A root is its set's minimum."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _build_local_stars(edges: DataFrame, flush_threshold: int) -> DataFrame:
    def build_star_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        return pa.record_batch(
            list(build_star_edges(table["node"].to_numpy(), table["other"].to_numpy())),
            ["node", "other"],
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > flush_threshold:
                yield build_star_batch(buffer)
                buffer = []
        if buffer:
            yield build_star_batch(buffer)

    return edges.mapInArrow(process_partition, EDGE_SCHEMA)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise(edges.groupBy("node").agg(F.min("other").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_src = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    edges_with_min = edges.join(_min_neighbours(edges), "node")
    return edges_with_min.select(
        new_src.alias("node"), col("least").alias("other")
    ).distinct()


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = stars.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.where((col("side") == 0) & (col("links") > 1)).isEmpty()
