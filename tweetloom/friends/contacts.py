"""Rank each user's contacts by score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tweetloom.friends.pairs import find_hubs, symmetrize_pairs
from tweetloom.operators.ordering import top_per_key
from tweetloom.operators.skew import salted_join


def scored_contacts(friends: DataFrame) -> DataFrame:
    """Return one row per user (`uid`) and contact (`cid`) with a `score`, excluding self-pairs."""
    non_self_pairs = friends.filter(col("uid") != col("cid"))
    return symmetrize_pairs(
        non_self_pairs.withColumn("score", col("intscore") * col("hscore"))
    )


def get_top_contacts(
    friends: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each user's top-scoring contacts, with their profile and the pair's latest tweet."""
    ranked_df = top_per_key(
        scored_contacts(friends), ["uid"], [desc("score"), "cid"], top_n
    )
    profiles = users.select(
        col("user_id_str").alias("cid"), "screen_name", "description"
    )
    joined_df = salted_join(
        ranked_df, profiles, "cid", "left", spread=["uid"], hot=find_hubs(friends)
    )
    return joined_df.select(
        "uid", "rank", "cid", "score", "screen_name", "description", "abs_latest"
    )
