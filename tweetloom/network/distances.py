"""Single-source shortest paths from the highest-degree user.

The search visits only junctions (users with three or more neighbours) and treats each chain
between two junctions as one weighted edge. Distances for all other users are then derived from the
junctions at the ends of their chain.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from tweetloom.network.chains import follow_chains
from tweetloom.network.graph import Graph
from tweetloom.sources.scratch import IterationCheckpoint, stash


def routes_from_hub(graph: Graph) -> DataFrame:
    """Return each user's distance from the hub (`hops`) and next hop towards it (`via_id`).

    Ties go to the smallest neighbour id. Both columns are null for unreachable users.
    """
    degrees = stash(graph.degrees(), "degrees")
    hub = degrees.orderBy(desc("degree"), "uid").first()
    is_hub = col("uid") == (hub and hub.uid)
    # Treat the hub as a junction regardless of its degree.
    degrees = degrees.withColumn("degree", when(is_hub, 3).otherwise(col("degree")))
    walks = stash(follow_chains(graph, degrees).filter(col("end_degree") > 2), "walks")
    to_junctions = replace(
        graph, arcs=walks.select("uid", col("end").alias("cid"), "length")
    )
    from_junctions = replace(graph, arcs=to_junctions.arcs.toDF("cid", "uid", "length"))

    junction_hops = _propagate_distances(
        from_junctions, degrees.filter(is_hub).select("uid", lit(0).alias("hops"))
    )
    by_user = junction_hops.union(
        _candidate_distances(to_junctions, junction_hops)
    ).groupBy("uid")
    distances = by_user.agg(F.min("hops").alias("hops"))
    nearest = F.min(struct("hops", "cid")).alias("nearest")
    routes = degrees.join(
        graph.from_neighbours(distances).groupBy("uid").agg(nearest), "uid", "left"
    )
    return routes.select(
        col("uid").alias("user_id_str"),
        when(is_hub, 0).otherwise(col("nearest.hops") + 1).alias("hops"),
        when(~is_hub, col("nearest.cid")).alias("via_id"),
    )


def _candidate_distances(graph: Graph, distances: DataFrame) -> DataFrame:
    hops = col("hops") + col("length")
    return graph.from_neighbours(distances).select("uid", hops.alias("hops"))


def _propagate_distances(graph: Graph, source: DataFrame) -> DataFrame:
    """Return (uid, hops) for every user reachable from `source`.

    Each iteration relaxes only the edges of users whose distance improved in the previous one.
    """
    checkpoint = IterationCheckpoint("routes")
    distances = source
    frontier = source
    while True:
        current = distances.withColumn("closer", lit(False))
        candidates = _candidate_distances(graph, frontier).withColumn(
            "closer", lit(True)
        )
        shortest = F.min(struct("hops", "closer")).alias("best")
        users = (
            current.union(candidates)
            .groupBy("uid")
            .agg(shortest)
            .select("uid", "best.*")
        )
        users, metrics = checkpoint.save(users, closer=count_if("closer"))
        distances = users.drop("closer")
        frontier = users.filter("closer").drop("closer")
        if not metrics["closer"]:
            return distances
