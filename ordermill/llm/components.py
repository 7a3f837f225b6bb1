"""Connected components: distributed in Spark, or with union-find within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ordermill.llm.rows import join_results, materialize_to_scratch

#: Size of two longs and their null flags.
_PAIR_BYTES = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``root`` that identifies its component.

    Nodes are longs, and self-loops are ignored. Each iteration relabels every node with whichever
    of itself and its neighbours has the lowest hash. This contracts any graph, including long
    chains, by a constant factor in expectation (Bögeholz, Brand and Todor, 2020).
    """
    label_maps = []
    edges = _normalize_edges(edges)
    while edge_count := edges.count():
        size_bytes = 2 * edge_count * _PAIR_BYTES
        labels = materialize_to_scratch(
            _find_min_neighbours(edges, salt=len(label_maps))
        )
        label_maps.append((labels, size_bytes))
        for endpoint, other in (("a", "b"), ("b", "a")):
            lookup = labels.withColumnRenamed("root", endpoint)
            edges = join_results(
                edges, lookup, {"node": col(endpoint)}, col(other), size_bytes
            )
        edges = _normalize_edges(edges)

    if not label_maps:
        return edges.toDF("node", "root")
    roots, size_bytes = label_maps.pop()
    for labels, labels_bytes in reversed(label_maps):
        final_roots = roots.withColumnRenamed("root", "later")
        joined = join_results(
            labels, final_roots, {"node": col("root")}, col("node"), size_bytes
        )
        roots = materialize_to_scratch(
            joined.select("node", coalesce("later", "root").alias("root"))
        )
        size_bytes = labels_bytes
    return roots


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``(a, b)`` pair. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_to_scratch(ordered.filter("a != b").distinct())


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    a_if_lower = when(xxhash64("a", lit(salt)) < xxhash64("b", lit(salt)), col("a"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        a_if_lower.otherwise(col("b")).alias("offer"),
    )
    min_neighbour = min_by("offer", xxhash64("offer", lit(salt)))
    return candidates.groupBy("node").agg(min_neighbour.alias("root"))
