"""Connected components of a graph that may be as large as the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import stored
from starsift.operators.joins import skew_aware_join
from starsift.session import register_pickle_by_value

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``parent``) edges, return each node with the smallest node in its component as ``parent``.

    The smallest node of a component has no row. This alternates the large-star and small-star steps of Kiveris et
    al. (2014), using aggregations and skew-aware joins so that a node may have any number of neighbours.
    """
    register_pickle_by_value()
    while True:
        edges = stored(
            edges.select("node", "parent")
            .mapInArrow(_contract_local_edges, EDGE_SCHEMA)
            .distinct(),
            "links",
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal star forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering a bounded number of edges at a time."""

    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return stars(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= _MAX_EDGES_PER_BATCH:
            yield contract(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield contract(buffer)


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents_df = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_aware_join(edges, grandparents_df, ["parent"]).selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    joined_df = skew_aware_join(edges, _find_min_parents(edges), ["node"], "inner")
    return joined_df.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, is_parent)"
    )
    role_counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0
