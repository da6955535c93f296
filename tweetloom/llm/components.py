"""Connected components of a graph with integer node IDs.

In each iteration, every task labels the components of its own edge partition, each node takes the
candidate label with the lowest random priority across tasks, and nodes that share a label are
contracted. This shrinks the graph by a constant factor even if no two edges in a partition share a
node, so the number of iterations is logarithmic in the graph size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tweetloom.llm.words import mix64
from tweetloom.operators.skew import hot_keys, join_both_ends, salted_join
from tweetloom.sources.scratch import stash, stash_with_metrics

EDGES_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Return (node, name) for each endpoint in `edges` (a, b); `name` is its component label."""
    edges, metrics = stash_with_metrics(edges.filter("a != b"), "links")
    num_tasks = max(math.ceil(metrics["rows"] / links_per_task), 1)

    def label_local_components(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique_inverse(
            np.stack([partition["a"].to_numpy(), partition["b"].to_numpy()])
        )
        priorities = mix64(mix64(nodes.view(np.uint64)) + np.uint64(iteration)).view(
            np.int64
        )
        priority_order = np.argsort(priorities)
        roots = priority_order[
            _min_reachable_node(*np.argsort(priority_order)[endpoints], len(nodes))
        ]
        return pa.table(
            {
                "node": nodes[priority_order],
                "name": nodes[roots],
                "draw": priorities[roots],
            }
        )

    partitions = edges.withColumn(
        "task", pmod(xxhash64("a", "b"), lit(num_tasks))
    ).groupBy("task")
    candidate_labels = partitions.applyInArrow(
        label_local_components, "node bigint, name bigint, draw bigint"
    )
    if num_tasks == 1:
        return stash(candidate_labels.drop("draw"), "names")

    labels = stash(
        candidate_labels.groupBy("node").agg(min_by("name", "draw").alias("name")),
        "names",
    )
    hot_nodes = hot_keys(edges.select(explode(array("a", "b")).alias("node")), "node")
    label_cols = "a_name", "b_name"
    contracted_edges = join_both_ends(edges, labels, hot_nodes, ends=("a", "b")).select(
        least(*label_cols).alias("a"), greatest(*label_cols).alias("b")
    )
    contracted_labels = label_components(
        contracted_edges.distinct(), links_per_task, iteration + 1
    ).toDF("name", "later")
    joined = salted_join(labels, contracted_labels, "name", "left", spread=["node"])
    return stash(
        joined.select("node", coalesce("later", "name").alias("name")), "names"
    )


def _min_reachable_node(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents
