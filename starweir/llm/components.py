"""Distributed connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starweir.llm.corpus import prepare_join_lookup, save, save_with_count
from starweir.llm.tasks import ship_package

# At 16 bytes per edge, a single task processes a graph of this size within a second.
MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the smallest id reachable from it.

    Each contraction merges nodes into a neighbour and is expected to remove at least a quarter of them. It is
    repeated until at most `max_task_edges` edges remain, which a single task then resolves.
    """
    ship_package(edges.sparkSession)
    return _components(edges.toDF("node", "other"), max_task_edges, 0)


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory graph, and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _components(edges: DataFrame, max_task_edges: int, iteration: int) -> DataFrame:
    edges, edge_count = save_with_count(
        edges.filter(col("node") != col("other")), "links"
    )
    if edge_count <= max_task_edges:
        return edges.coalesce(1).mapInArrow(
            _resolve_partition_components, "node long, component long"
        )
    targets = save(_choose_contraction_targets(edges, iteration), "merges")
    remapped = edges.join(targets, "node").select("target", "other")
    contracted = remapped.join(targets.toDF("other", "other_target"), "other").select(
        "target", "other_target"
    )
    target_labels = _components(
        contracted.toDF("node", "other").distinct(), max_task_edges, iteration + 1
    )
    labels = targets.join(
        prepare_join_lookup(target_labels.toDF("target", "label"), "labels"),
        "target",
        "left",
    )
    labelled = save(
        labels.select("node", coalesce("label", "target").alias("label")), "labels"
    )
    component_ids = prepare_join_lookup(
        labelled.groupBy("label").agg(F.min("node").alias("component")), "smallest"
    )
    return labelled.join(component_ids, "label").select("node", "component")


def _choose_contraction_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which collapses star graphs in one step. Later iterations rank by a reseeded
    hash, which shortens chains regardless of how their ids are ordered.
    """

    def with_rank(col_name: str) -> Column:
        rank = xxhash64(col_name, lit(iteration)) if iteration else col(col_name)
        return struct(rank.alias("rank"), col(col_name).alias("id"))

    min_endpoint = least(with_rank("node"), with_rank("other"))
    candidates = edges.select(
        min_endpoint.alias("first"), explode(array("node", "other")).alias("chooser")
    )
    return (
        candidates.groupBy("chooser")
        .agg(min_by("first.id", "first.rank"))
        .toDF("node", "target")
    )


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), ["node", "component"]
        )
