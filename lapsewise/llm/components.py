"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, pmod, xxhash64

from lapsewise.llm.tables import materialize, materialize_with_metrics
from lapsewise.operators.joins import lookup

LINK_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1_000_000


def to_star_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Contract an edge list to stars, linking each node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return pa.table({"node": nodes, "parent": nodes[parents]}).filter(
        nodes != nodes[parents]
    )


def _contract(links: pa.Table) -> pa.Table:
    return to_star_links(links["node"].to_numpy(), links["parent"].to_numpy())


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup(links, grandparents, "parent").select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node), omitting roots.

    ``links`` has two integer columns. Each iteration hash-partitions the links into buckets of
    bounded size, contracts each bucket to stars, and halves the depth of the resulting trees. Links
    are partitioned by child node, which spreads a large component over all buckets to avoid skew.
    """
    links = links.toDF("node", "parent")
    partition_keys = ["node", "parent"]
    previous_state = None
    endpoint_sum = F.sum(col("node").cast("decimal(20)") + col("parent"))
    while True:
        # Convergence check: any change lowers either the link count or the sum of the endpoints.
        links, *state = materialize_with_metrics(
            links.distinct(), count("*"), endpoint_sum
        )
        if state == previous_state:
            return links.toDF("node", "component")
        n_buckets = state[0] // links_per_task + 1
        stars = materialize(
            links.withColumn("share", pmod(xxhash64(*partition_keys), n_buckets))
            .groupBy("share")
            .applyInArrow(_contract, LINK_SCHEMA)
        )
        if n_buckets == 1:
            return stars.toDF("node", "component")
        previous_state = state if partition_keys == ["node"] else None
        links = _link_to_grandparents(stars)
        partition_keys = ["node"]
