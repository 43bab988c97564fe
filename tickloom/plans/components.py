"""Connected components of a graph with string or numeric node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.lookup import salted_join
from tickloom.plans.scratch import stored

LINK_SCHEMA = "node string, root string"


def component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    ``links`` are ``(node, root)`` edges with ``root < node``. They are rewritten by alternating large-star and
    small-star steps (Kiveris et al., 2014), which never increase the edge count and converge in a
    polylogarithmic number of iterations.
    """
    links = stored(links.distinct())
    while not _is_star_forest(links):
        links = stored(_small_star(_large_star(links)))
    return links


def star_links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges ``(src[i], dst[i])`` to a minimal set linking each node to the smallest in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(node_ids))
    root = node_indices.copy()
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != node_indices
    columns = {"node": node_ids[is_child], "root": node_ids[root[is_child]]}
    return pa.record_batch(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its parent's smallest parent, if any. The join is salted as most edges may share a root."""
    min_parents = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return salted_join(links, min_parents, ["root"], "node", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = links.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        links.join(min_parents, "node")
        .select(relinked_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (name, hangs)")
    return (
        endpoints.groupBy("name")
        .agg((F.bool_or("hangs") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
