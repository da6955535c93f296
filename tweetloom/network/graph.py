"""The undirected contact graph and helpers shared by the graph algorithms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tweetloom.friends.pairs import PAIR_KEY, symmetrize_pairs, extract_interactions
from tweetloom.operators.skew import (
    HotKeys,
    hot_keys,
    join_both_ends,
    salted_join,
    stash_with_hot_keys,
)
from tweetloom.sources.scratch import stash_with_metrics


@dataclass(frozen=True)
class Graph:
    """Materialized `arcs` (uid, cid), one per edge direction, and the high-degree users, `hubs`."""

    arcs: DataFrame
    arc_count: int
    hubs: HotKeys

    @classmethod
    def of(cls, arcs: DataFrame) -> "Graph":
        """Materialize the arcs and detect the hubs."""
        materialized, metrics = stash_with_metrics(arcs, "arcs")
        return cls(
            materialized,
            metrics["rows"],
            hot_keys(materialized, "uid", at_most=metrics["rows"]),
        )

    def degrees(self) -> DataFrame:
        """Return (uid, degree) for every user."""
        return self.arcs.groupBy("uid").agg(count("*").alias("degree"))

    def from_neighbours(self, users: DataFrame) -> DataFrame:
        """Inner-join each arc's `cid` to `users.uid`, adding that neighbour's other columns."""
        neighbours = users.withColumnRenamed("uid", "cid")
        return salted_join(self.arcs, neighbours, "cid", spread=["uid"], hot=self.hubs)

    def renamed(self, labels: DataFrame) -> DataFrame:
        """Return the arcs with both endpoints relabelled using the (uid, name) mapping `labels`."""
        labelled = join_both_ends(self.arcs, labels, self.hubs)
        endpoints = (col(f"{end}_name").alias(end) for end in PAIR_KEY)
        return labelled.select(*endpoints, *self.arcs.drop(*PAIR_KEY).columns)


def contact_graph(tweets: DataFrame) -> Graph:
    """Build a graph with one edge per pair of distinct users linked by a reply or retweet."""
    edges = (
        extract_interactions(tweets)
        .filter(col("uid") != col("cid"))
        .select(*PAIR_KEY)
        .distinct()
    )
    return Graph.of(symmetrize_pairs(edges))


def resolve_labels(levels: Sequence[tuple[Graph, DataFrame]]) -> DataFrame:
    """Compose the label mappings of all levels into each user's final label, as (uid, name)."""
    resolved = levels[-1][1]
    for graph, labels in reversed(levels[:-1]):
        next_labels = resolved.toDF("name", "later")
        joined = salted_join(
            labels, next_labels, "name", "left", spread=["uid"], hot=graph.hubs
        )
        resolved = joined.select("uid", coalesce("later", "name").alias("name"))
    return resolved


def with_group_id_and_size(labels: DataFrame, prefix: str) -> DataFrame:
    """Return each user with the id (minimum user id) and size of the group sharing their `name`."""
    members, hot_groups = stash_with_hot_keys(
        labels.select("uid", "name"), prefix, "name"
    )
    groups = members.groupBy("name").agg(
        F.min("uid").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    enriched = salted_join(members, groups, "name", spread=["uid"], hot=hot_groups)
    return enriched.drop("name").withColumnRenamed("uid", "user_id_str")
