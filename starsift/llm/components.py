"""Connected components of a document graph, computed with distributed joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.operators.joins import join_table

EDGE_SCHEMA = "doc_id bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to the smallest id in its component, returned as ``parent``.

    Each iteration moves a document's other edges to its smallest neighbour, and shortcuts edges to
    their target's smallest neighbour (based on Liu and Tarjan, 2019). The edge count never grows,
    and shortcutting halves the length of a path per iteration.
    """
    doc_id, parent, min_neighbour, grandparent = map(
        col, ("doc_id", "parent", "least", "above")
    )
    while True:
        oriented_edges = edges.select(greatest(doc_id, parent), least(doc_id, parent))
        # One shuffle yields both the distinct edges and, with a null parent, the min neighbours.
        grouped = materialize_and_clean_shuffle(
            oriented_edges.toDF("doc_id", "parent")
            .filter(doc_id != parent)
            .groupingSets([[doc_id, parent], [doc_id]], doc_id, parent)
            .agg(F.min(parent).alias("least"))
        )
        edges = grouped.filter(parent.isNotNull()).select(doc_id, parent)
        min_neighbours = grouped.filter(parent.isNull()).select(doc_id, min_neighbour)
        joined = join_table(edges, min_neighbours, "doc_id")
        joined = join_table(
            joined, min_neighbours.toDF("parent", "above"), "parent", "left"
        )
        if joined.filter((parent != min_neighbour) | grandparent.isNotNull()).isEmpty():
            return edges
        edges = joined.select(
            when(parent == min_neighbour, doc_id)
            .otherwise(min_neighbour)
            .alias("doc_id"),
            coalesce(grandparent, parent).alias("parent"),
        )


def spanning_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce a task's edges to a spanning forest, with at most one parent per document."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    union_components(roots, endpoints[: len(left)], endpoints[len(left) :])
    has_parent = ids != ids[roots]
    return {"doc_id": ids[has_parent], "parent": ids[roots][has_parent]}


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, so ``roots`` maps each index to the smallest in its component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
