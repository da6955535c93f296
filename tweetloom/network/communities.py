"""Community detection by modularity optimisation.

First, communities merge with their best neighbour in parallel, contracting the graph at each step.
Then individual users move to the neighbouring community with the highest gain. Each phase ends when
modularity stops improving. Ties are broken by id hashes, so the result is deterministic.
"""

from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tweetloom.friends.pairs import PAIR_KEY
from tweetloom.network.graph import Graph, with_group_id_and_size, resolve_labels
from tweetloom.operators.skew import hot_keys, join_both_ends, salted_join
from tweetloom.sources.scratch import stash_with_metrics


def find_communities(graph: Graph, min_gain: float = 0.01) -> DataFrame:
    """Return each user with their community's id (its minimum user id) and size."""
    labels = _merge_groups(graph, min_gain)
    return with_group_id_and_size(_move_users(graph, labels, min_gain), "community")


def _persist_with_modularity(
    nodes: DataFrame, size_column: str, arc_count: int
) -> tuple[DataFrame, float]:
    """Materialise `nodes` and compute modularity from their `inner` arcs and community `volume`."""
    materialised, metrics = stash_with_metrics(
        nodes,
        "groups",
        inner=F.sum("inner"),
        expected=F.sum(
            col(size_column).cast("decimal(18, 0)")
            * col("volume").cast("decimal(18, 0)")
        ),
    )
    if not arc_count:
        return materialised, 0.0
    return materialised, float(
        (metrics["inner"] - metrics["expected"] / Decimal(arc_count)) / arc_count
    )


def _internal_weight(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0)).alias("inner")


def _merge_groups(graph: Graph, min_gain: float) -> DataFrame:
    """Merge communities and return (uid, name) labels. Internal arcs become weighted self-loops."""
    total_weight = graph.arc_count
    level = Graph(graph.arcs.withColumn("weight", lit(1)), total_weight, graph.hubs)
    levels, prev_modularity = [], -1.0
    while True:
        targets, modularity = _persist_with_modularity(
            _best_merge_targets(level, total_weight), "volume", total_weight
        )
        if modularity - prev_modularity < min_gain:
            regressed = modularity < prev_modularity and len(levels) > 1
            return resolve_labels(levels[:-1] if regressed else levels)
        # Mutual merge targets take the smaller label, as does any community targeting either one.
        next_hops = targets.select(
            col("uid").alias("partner"), col("partner").alias("onward")
        )
        two_hops = salted_join(
            targets, next_hops, "partner", spread=["uid"], hot=level.hubs
        )
        labels = two_hops.select("uid", least("partner", "onward").alias("name"))
        levels.append((level, labels))
        level = Graph.of(
            level.renamed(labels)
            .groupBy(*PAIR_KEY)
            .agg(F.sum("weight").alias("weight"))
        )
        prev_modularity = modularity


def _best_merge_targets(level: Graph, total_weight: int) -> DataFrame:
    """Pick each community's neighbour with the highest merge gain, or itself if none gains."""
    volumes = level.arcs.groupBy("uid").agg(F.sum("weight").alias("volume"))
    is_self_loop = col("uid") == col("cid")
    expected_weight = (
        col("uid_volume").cast("double") * col("cid_volume") / total_weight
    )
    gain = col("weight") - expected_weight
    candidate = struct(gain, xxhash64(least(*PAIR_KEY), greatest(*PAIR_KEY)), "cid")
    best_target = F.max(when(~is_self_loop & (gain > 0), candidate))["cid"]
    return (
        join_both_ends(level.arcs, volumes, level.hubs)
        .groupBy("uid")
        .agg(
            coalesce(best_target, col("uid")).alias("partner"),
            F.max("uid_volume").alias("volume"),
            _internal_weight(is_self_loop),
        )
    )


def _move_users(graph: Graph, labels: DataFrame, min_gain: float) -> DataFrame:
    """Run the local moving phase and return the best (uid, name) labels found.

    Each iteration measures the modularity of the labels it started with.
    """
    current, metrics = stash_with_metrics(labels.join(graph.degrees(), "uid"), "groups")
    best, prev_modularity = current, -1.0
    for iteration in count():
        moves = _best_moves(
            graph, current.select("uid", "name", "degree"), metrics["rows"], iteration
        )
        updated, modularity = _persist_with_modularity(moves, "degree", graph.arc_count)
        if modularity > prev_modularity:
            best = current
        if modularity - prev_modularity < min_gain:
            return best
        current, prev_modularity = updated, modularity


def _best_moves(
    graph: Graph, users: DataFrame, user_count: int, iteration: int
) -> DataFrame:
    """Pick each user's next community. `inner` and `volume` refer to their current one."""
    volumes = users.groupBy("name").agg(F.sum("degree").alias("volume"))
    hot_labels = hot_keys(users, "name", at_most=user_count)
    with_volume = salted_join(
        users.drop("degree"), volumes, "name", spread=["uid"], hot=hot_labels
    )
    candidates = (
        graph.from_neighbours(with_volume)
        .select(*with_volume.columns, lit(1).alias("weight"))
        .unionByName(with_volume.withColumn("weight", lit(0)))
        .groupBy(*with_volume.columns)
        .agg(F.sum("weight").alias("weight"))
    )
    current_labels = users.withColumnRenamed("name", "home")

    is_current = col("name") == col("home")
    degree = col("degree")
    volume_without_user = col("volume") - when(is_current, degree).otherwise(0)
    gain = col("weight") - degree.cast("double") * volume_without_user / graph.arc_count
    # Freeze a quarter of the users per iteration so that neighbours do not swap labels forever.
    can_move = pmod(xxhash64("uid", lit(iteration)), lit(4)) > 0
    return (
        salted_join(candidates, current_labels, "uid", spread=["name"], hot=graph.hubs)
        .groupBy("uid", "degree")
        .agg(
            F.max(when(is_current | can_move, struct(gain, is_current, "name")))[
                "name"
            ].alias("name"),
            F.max(when(is_current, col("volume"))).alias("volume"),
            _internal_weight(is_current),
        )
    )
