"""Connected components of a graph of any size and diameter.

The algorithm alternates the small-star and large-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), and converges in a number of iterations logarithmic in the graph's
size. The small-star step is extended to fully contract the subgraph within each partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.quality import duplicate_keys
from candlewick.operators.skew import lookup_join
from candlewick.sources.scratch import RollingTable

LINKS_PER_TASK = 1_000_000
MIN_TASKS = 4


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every endpoint; a component's id is its smallest node id.

    ``edges`` has two bigint columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    endpoint_cols = edges.columns
    graph = RollingTable(
        edges.select(F.greatest(*endpoint_cols), F.least(*endpoint_cols)).toDF(
            "node", "parent"
        )
    )
    links = graph.advance(lambda df: df.where("parent < node").distinct())
    n_partitions = max(links.count() // links_per_task + 1, MIN_TASKS)

    # A high-degree node can initially skew the ``node`` column. After one contraction it has at
    # most one row per partition, so later iterations can partition evenly by ``node`` alone.
    links = graph.advance(
        lambda df: _contract_partitions(df.repartition(n_partitions, "node", "parent"))
    )
    while not _is_star_forest(links):
        links = graph.advance(
            lambda df: _contract_partitions(
                _link_to_grandparents(df).repartition(n_partitions, "node")
            )
        )

    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return links.union(roots).withColumnRenamed("parent", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    nodes_and_parents = links.select("node").union(links.select("parent").distinct())
    return duplicate_keys(nodes_and_parents, ["node"]).isEmpty()


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent, if it has one."""
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = lookup_join(links, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _contract_partitions(links: DataFrame) -> DataFrame:
    """Within each partition, link every node directly to its smallest reachable node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = [np.column_stack(batch.columns) for batch in batches]
        if not edge_batches:
            return
        nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
        edges = edges.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(edges):
            np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        has_parent = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
        )

    return links.mapInArrow(contract_partition, "node bigint, parent bigint")
