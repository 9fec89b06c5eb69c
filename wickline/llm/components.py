"""Compute the connected components of an edge list.

Following Kiveris et al. (2014), the algorithm alternates two steps that preserve connectivity and
never increase the edge count: each task contracts its local components into stars centred on their
smallest nodes, then every node reconnects its larger neighbours to its smallest one. Edges are
partitioned by their larger endpoint, so the centre of a huge star does not skew a single task.
Edges are counted before each iteration, and once they fit in one task that iteration is the last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.workers import ship_package
from wickline.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node in the ``node, root`` edge list to the smallest node in its component."""
    ship_package(edges.sparkSession)
    edges = materialize(_contract(edges).filter("node != root"), "links")
    while (num_partitions := edges.count() // links_per_task + 1) > 1:
        stars = _contract(edges.repartition(num_partitions, "node"))
        edges = materialize(stars.filter("node != root"), "links")
        if _has_converged(edges):
            return edges.union(edges.select("root", "root").distinct())
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = edges.join(parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
    return _contract(edges.coalesce(1))


def _contract(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_find_local_components, "node long, root long")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    root_counts = endpoints.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("ties")
    )
    return root_counts.filter("ties > 1").isEmpty()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not pairs:
        return
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
