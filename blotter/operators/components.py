"""Connected components by iterative graph contraction, for graphs of any size and diameter."""

import logging
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from blotter.operators.joins import lookup_join
from blotter.workspace import checkpoint

logger = logging.getLogger(__name__)

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(vertex, component)`` for every vertex of the ``(source, target)`` edges; ids are strings or integers.

    A component is identified by one of its vertices. Each task finds the components within its edge partition.
    Vertices shared between partitions link those local components, and the links form the next, smaller graph.
    Vertices are ranked by a new hash at each level, which shrinks even a single long chain geometrically.
    Iteration stops when the remaining edges fit in one partition.
    """
    vertex_type = edges.schema["source"].dataType.simpleString()
    edges = checkpoint(edges.select("source", "target").distinct())
    levels = []
    for seed in count():
        tasks = max(1, math.ceil(edges.count() / edges_per_task))
        logger.info("Merging level %d of the graph in %d tasks", seed, tasks)
        oriented = _orient_edges(edges, seed)
        partitioned = (
            oriented.repartitionByRange(tasks, "follower", "leader")
            if tasks > 1
            else oriented.coalesce(1)
        )
        labels = checkpoint(
            partitioned.mapInArrow(
                _label_partition, f"vertex {vertex_type}, component {vertex_type}"
            )
        )
        if tasks == 1:
            break
        # A vertex has at most one label per task, which bounds the collected list.
        label_lists = checkpoint(
            labels.groupBy("vertex").agg(
                sort_array(collect_list("component")).alias("labels")
            )
        )
        levels.append(label_lists.select("vertex", get("labels", 0).alias("parent")))
        links = label_lists.select(
            get("labels", 0).alias("source"), explode("labels").alias("target")
        )
        edges = checkpoint(links.filter(col("source") != col("target")).distinct())

    for level in reversed(levels):
        joined = lookup_join(
            level, labels.withColumnRenamed("vertex", "parent"), ["parent"], "left"
        )
        labels = checkpoint(
            joined.select("vertex", coalesce("component", "parent").alias("component"))
        )
    return labels


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the updated roots (the lowest index in each component)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _orient_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Make the endpoint with the lower hash the ``leader``, so sorting by ``follower`` co-locates adjacent edges."""
    endpoints = [
        struct(xxhash64(lit(seed), c).alias("rank"), col(c).alias("end"))
        for c in edges.columns
    ]
    leader = least(*endpoints)
    follower = greatest(*endpoints)
    return edges.select(
        leader["end"].alias("leader"),
        follower["end"].alias("follower"),
        leader["rank"].alias("rank"),
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each vertex with the lowest-ranked vertex it is connected to within the partition."""
    buffered = list(batches)
    if not buffered:
        return
    edges = pa.Table.from_batches(buffered).sort_by("rank")
    endpoints = pa.concat_arrays(
        edges["leader"].chunks + edges["follower"].chunks
    ).dictionary_encode()
    left, right = np.split(endpoints.indices.to_numpy(), 2)
    roots = merge_roots(np.arange(len(endpoints.dictionary)), left, right)
    yield pa.record_batch(
        {"vertex": endpoints.dictionary, "component": endpoints.dictionary.take(roots)}
    )
