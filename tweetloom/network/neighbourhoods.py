"""Two-hop neighbourhood metrics: common contacts and reach."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from tweetloom.friends.pairs import PAIR_KEY
from tweetloom.network.graph import Graph
from tweetloom.operators.skew import join_both_ends
from tweetloom.sources.scratch import stash

# 2**12 registers give a standard error of 1.6%. Errors are correlated across a hub's neighbours.
_SKETCH_BITS = 12


def common_contacts(graph: Graph) -> DataFrame:
    """Return each edge with its endpoint degrees, common neighbour count and Jaccard `overlap`.

    The overlap excludes the endpoints themselves. To count triangles, every edge is oriented
    towards its higher-degree endpoint. This bounds out-degrees by the square root of the arc count,
    so a hub's adjacency list is short and its neighbours are never enumerated pairwise.
    """
    edges = graph.arcs.filter(col("uid") < col("cid"))
    edges = stash(join_both_ends(edges, graph.degrees(), graph.hubs), "edges")
    ends = [
        struct(col(f"{end}_degree").alias("size"), col(end).alias("id"))
        for end in PAIR_KEY
    ]
    oriented = edges.select(
        least(*ends)["id"].alias("low"), greatest(*ends)["id"].alias("high")
    )
    adjacency = oriented.groupBy("low").agg(collect_list("high").alias("above"))

    triangles = join_both_ends(
        oriented, adjacency, graph.hubs, ends=("low", "high")
    ).select(
        "low", "high", explode(array_intersect("low_above", "high_above")).alias("top")
    )
    triangle_edges = [
        struct(least(*edge).alias("uid"), greatest(*edge).alias("cid"))
        for edge in (("low", "high"), ("low", "top"), ("high", "top"))
    ]
    triangle_counts = (
        triangles.select(inline(array(*triangle_edges))).groupBy(*PAIR_KEY).count()
    )

    shared_count = coalesce("count", lit(0))
    union_size = col("uid_degree") + col("cid_degree") - 2 - shared_count
    return edges.join(triangle_counts, PAIR_KEY, "left").select(
        *PAIR_KEY,
        "uid_degree",
        "cid_degree",
        shared_count.alias("shared_count"),
        coalesce(try_divide(shared_count, union_size), lit(0.0)).alias("overlap"),
    )


def two_hop_reach(graph: Graph) -> DataFrame:
    """Return each user's degree and the approximate number of other users within two hops.

    Each neighbourhood is summarized in a bounded-size HyperLogLog sketch, and the sketches of a
    user's neighbours are merged.
    """
    member = explode(array(xxhash64("uid"), xxhash64("cid"))).alias("member")
    sketches = (
        graph.arcs.select("uid", member)
        .groupBy("uid")
        .agg(hll_sketch_agg("member", _SKETCH_BITS).alias("circle"))
    )
    reach = hll_sketch_estimate(hll_union_agg("circle")) - 1
    return (
        graph.from_neighbours(sketches)
        .groupBy(col("uid").alias("user_id_str"))
        .agg(
            count("*").alias("degree"),
            greatest(reach, count("*")).alias("reach_estimate"),
        )
    )
