"""Traversal of chains of degree-2 nodes in a logarithmic number of iterations.

Advancing one edge at a time takes as many iterations as the longest chain has edges. Pointer
jumping instead doubles the length of each walk in every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from tweetloom.network.graph import Graph
from tweetloom.sources.scratch import IterationCheckpoint, stash_with_metrics


def follow_chains(graph: Graph, degrees: DataFrame) -> DataFrame:
    """Extend each arc (uid, cid) to the first node whose degree in `degrees` is not 2.

    Returns that node as `end`, with its `end_degree` and the walk's `length` in edges. A pure cycle
    has no such node, so the walk stops at an arbitrary node with an `end_degree` of 2.
    """
    is_active = col("end_degree") == 2
    initial_walks = graph.from_neighbours(degrees).select(
        "uid",
        "cid",
        col("uid").alias("last"),
        col("cid").alias("end"),
        col("degree").alias("end_degree"),
        lit(1).alias("length"),
    )
    walks, counts = stash_with_metrics(initial_walks, "walks", open=count_if(is_active))
    if not counts["open"]:
        return walks.drop("last")

    # Only walks that start inside a chain can extend other walks, so iterate on those alone.
    inner_arcs = walks.filter(is_active).select(
        col("cid").alias("uid"), col("uid").alias("cid")
    )
    checkpoint = IterationCheckpoint("chains")
    prev_active_count = None
    inner_walks, counts = checkpoint.save(
        walks.join(inner_arcs, ["uid", "cid"], "semi"), open=count_if(is_active)
    )
    while counts["open"] not in (0, prev_active_count):
        prev_active_count = counts["open"]
        inner_walks, counts = checkpoint.save(
            _extend_walks(inner_walks, inner_walks), open=count_if(is_active)
        )
    return _extend_walks(walks, inner_walks).drop("last")


def _extend_walks(walks: DataFrame, inner_walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk that leaves its end node without backtracking."""
    is_active = col("end_degree") == 2
    next_walk = col("onward")
    continuations = inner_walks.select(
        col("uid").alias("end"), struct("*").alias("onward")
    )
    joined = (
        walks.filter(is_active)
        .join(continuations, "end")
        .filter(next_walk["cid"] != col("last"))
    )
    end_columns = (
        next_walk[name].alias(name) for name in ("last", "end", "end_degree")
    )
    extended = joined.select(
        "uid", "cid", *end_columns, col("length") + next_walk["length"]
    )
    return walks.filter(~is_active).union(extended)
