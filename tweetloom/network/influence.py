"""Weighted PageRank over replies and retweets.

The job solves x = 1 + damping * P'x and scales x to sum 1 at the end. That equals PageRank with
the share of users without outgoing edges spread evenly, and needs no global sum per step. Starting
from 1 the values only grow, and once none grows by more than e in a step, every single value is
within the fraction e of its limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from tweetloom.friends.pairs import extract_interactions
from tweetloom.operators.skew import (
    HotKeys,
    explode_salts,
    hot_key_rows,
    hash_salt,
    salted_join,
    stash_with_hot_keys,
)
from tweetloom.session import shuffle_partitions
from tweetloom.sources.scratch import IterationCheckpoint, stash_with_metrics

# Steps that run as one job, between two stored states.
_STEPS_PER_JOB = 6


def page_rank(
    tweets: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """The `influence` of every user who interacts with another. A reply weighs two retweets."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges, loud = stash_with_hot_keys(
        extract_interactions(tweets)
        .filter(col("uid") != col("cid"))
        .groupBy("user_id_str", "target")
        .agg(F.sum(when(col("kind") == "reply", 2).otherwise(1)).alias("weight")),
        "edges",
        "user_id_str",
    )
    ends = explode(array("user_id_str", "target")).alias("user_id_str")
    users = edges.select(ends).distinct()
    links, size = stash_with_metrics(
        _build_transition_links(edges, users, damping, loud), "links"
    )
    if size["rows"] > hot_key_rows(tweets.sparkSession):
        # The links stay in place for all steps; a lost partition is rebuilt from the stored copy.
        links = links.repartition(
            shuffle_partitions(tweets.sparkSession), *_sender_join_keys(loud)
        ).persist()

    loop = IterationCheckpoint("ranks")
    ranks = users.withColumn("rank", lit(1.0))
    try:
        links.count()
        while True:
            for _ in range(_STEPS_PER_JOB):
                ranks = _page_rank_step(links, ranks, loud)
            ranks, sums = loop.save(ranks, growth=F.max("growth"), total=F.sum("rank"))
            if not sums["rows"] or sums["growth"] <= tolerance:
                break
    finally:
        links.unpersist()
    return ranks.select("user_id_str", (col("rank") / sums["total"]).alias("influence"))


def _sender_join_keys(loud: HotKeys) -> list[str]:
    """Without a salt, each step finds the ranks where the one before has left them."""
    return ["user_id_str", "salt"] if loud else ["user_id_str"]


def _page_rank_step(links: DataFrame, ranks: DataFrame, loud: HotKeys) -> DataFrame:
    if loud:
        ranks = loud.with_salts(ranks, ["user_id_str"], "salt")
        ranks = ranks.withColumn("salt", explode_salts(col("salt")))
    if links.is_cached:
        ranks = ranks.hint("shuffle_hash")
    rank = expr("1 + sum(rank * share)")
    before = expr("max(rank) FILTER (WHERE user_id_str = target)")
    return (
        links.join(ranks, _sender_join_keys(loud))
        .groupBy(col("target").alias("user_id_str"))
        .agg(rank.alias("rank"), (rank - before).alias("growth"))
    )


def _build_transition_links(
    edges: DataFrame, users: DataFrame, damping: float, loud: HotKeys
) -> DataFrame:
    """(user_id_str, target, share, salt). An empty self-link keeps each user in every step."""
    totals = edges.groupBy("user_id_str").agg(F.sum("weight").alias("total"))
    shares = salted_join(
        edges, totals, "user_id_str", spread=["target"], hot=loud
    ).select(
        "user_id_str", "target", (damping * col("weight") / col("total")).alias("share")
    )
    links = shares.union(users.select("user_id_str", "user_id_str", lit(0.0)))
    counted = loud.with_salts(links, ["user_id_str"], "salt")
    return counted.withColumn("salt", hash_salt(col("salt"), ["target"]))
