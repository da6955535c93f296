"""Exact core numbers.

Every user's bound starts at their degree and falls to the greatest k for which k neighbours have
a bound of at least k, until none changes (Montresor et al., "Distributed k-Core Decomposition",
2013). All cores are found at once, instead of peeling one after the other. Trees that hang off the
graph would lose one link per pass, so they are cut off beforehand, a whole chain at a time.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, least, lit

from tweetloom.network.chains import follow_chains
from tweetloom.network.graph import Graph
from tweetloom.operators.skew import hot_key_rows, join_both_ends
from tweetloom.sources.scratch import IterationCheckpoint, stash_with_metrics

# Passes over the whole graph that run as one job.
_PASSES_PER_JOB = 3

# Once fewer than one user in this many changes, only their neighbours are looked at again.
_FEW_CHANGES_THRESHOLD = 20


def core_numbers(graph: Graph) -> DataFrame:
    """Each user's degree and core number."""
    users = graph.degrees().join(_core_upper_bounds(_prune_trees(graph)), "uid", "left")
    core_number = coalesce("bound", lit(1)).cast("int").alias("core_number")
    return users.select(col("uid").alias("user_id_str"), "degree", core_number)


def _prune_trees(graph: Graph) -> Graph:
    """Cuts off all dead ends until none is left. Each time, at most half as many new ones show."""
    while True:
        doomed = follow_chains(graph, graph.degrees()).filter(col("end_degree") == 1)
        dead_ends, found = stash_with_metrics(doomed.select("cid"), "dead-ends")
        if not found["rows"]:
            return graph
        rest = join_both_ends(graph.arcs, dead_ends, graph.hubs, "anti")
        arcs, size = stash_with_metrics(rest.select("uid", "cid"), "arcs")
        graph = replace(graph, arcs=arcs, arc_count=size["rows"])


def _core_upper_bounds(graph: Graph) -> DataFrame:
    # In a graph that is only a task's worth of rows, picking out a part costs more than it saves.
    is_large = graph.arc_count > hot_key_rows(graph.arcs.sparkSession)
    loop = IterationCheckpoint("cores")
    start = graph.degrees().toDF("uid", "bound").withColumn("fell", lit(True))
    users, counts = loop.save(start, fell=count_if("fell"))
    while counts["fell"]:
        bounds = users.select("uid", "bound")
        if is_large and counts["fell"] * _FEW_CHANGES_THRESHOLD < counts["rows"]:
            bounds = _tighten_bounds(
                _neighbour_subgraph(graph, users.filter("fell")), bounds
            )
        else:
            for _ in range(_PASSES_PER_JOB):
                bounds = _tighten_bounds(graph, bounds)
        lowered = users.join(bounds.toDF("uid", "new"), "uid", "left").select(
            "uid",
            least("bound", "new").alias("bound"),
            (col("new") < col("bound")).alias("fell"),
        )
        users, counts = loop.save(lowered, fell=count_if("fell"))
    return users.select("uid", "bound")


def _neighbour_subgraph(graph: Graph, users: DataFrame) -> Graph:
    """The graph cut down to the arcs that start at a neighbour of the users."""
    neighbours = graph.from_neighbours(users.select("uid")).select("uid").distinct()
    arcs = graph.from_neighbours(neighbours).select("cid", "uid").toDF("uid", "cid")
    return replace(graph, arcs=arcs)


def _tighten_bounds(graph: Graph, bounds: DataFrame) -> DataFrame:
    """The window runs over a histogram of the neighbours' bounds, which is short even for hubs."""
    histogram = graph.from_neighbours(bounds).groupBy("uid", "bound").count()
    at_least = F.sum("count").over(Window.partitionBy("uid").orderBy(desc("bound")))
    levels = histogram.select("uid", least("bound", at_least).alias("level"))
    return levels.groupBy("uid").agg(F.max("level").alias("bound"))
