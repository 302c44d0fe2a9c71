"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.llm.frames import store, store_compacted
from hailway.llm.tasks import Batches, map_batches
from hailway.operators.joins import lookup_join


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` has the binary columns ``node`` and ``other``. Each iteration merges every node into the neighbour with
    the lowest random priority, which shrinks the graph by a constant factor on average, even for a path graph. Once
    at most ``links_per_task`` edges remain, the rest is solved in a single task.
    """
    return _contract_graph(
        store_compacted(edges.select("node", "other")), links_per_task, 0
    )


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component, given edges (``src``, ``dst``)."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_graph(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    if edges.count() <= links_per_task:
        return store(
            map_batches(
                edges.coalesce(1),
                _solve_components_locally,
                "node binary, component binary",
            )
        )
    endpoints = F.explode(F.array("node", "other"))
    neighbours = edges.withColumn("end", endpoints).withColumn("option", endpoints)
    priority = F.struct(F.xxhash64(F.lit(depth), "option"), "option")
    mapping = store(
        neighbours.groupBy("end").agg(F.min(priority)["option"].alias("moved"))
    )
    for end_col in ("node", "other"):
        edges = (
            lookup_join(edges, mapping, {"end": end_col}, "inner")
            .withColumn(end_col, F.col("moved"))
            .drop("moved")
        )
    contracted = store(edges.filter(F.col("node") != F.col("other")).distinct())
    labels = lookup_join(
        mapping,
        _contract_graph(contracted, links_per_task, depth + 1),
        {"node": "moved"},
    )
    return store(
        labels.select(
            F.col("end").alias("node"),
            F.coalesce("component", "moved").alias("component"),
        )
    )


def _solve_components_locally(batches: Batches) -> Batches:
    if batches := list(batches):
        nodes = pa.concat_arrays(
            [batch[col] for col in ("node", "other") for batch in batches]
        ).dictionary_encode()
        roots = min_component_labels(
            len(nodes.dictionary), *np.split(nodes.indices.to_numpy(), 2)
        )
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(roots)}
        )
