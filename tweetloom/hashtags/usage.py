"""Hashtag usage per tweet and per author."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
)

from tweetloom.functions.tags import TAG_SEPARATOR, distinct_tags, tags
from tweetloom.operators.skew import (
    HotKeys,
    explode_salts,
    merge_by_key,
    hot_keys,
    hash_salt,
    salted_join,
    stash_with_hot_keys,
)
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently


def tagged(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each tweet into one row per distinct `tag`, keeping the given columns."""
    return tweets.select(*columns, explode(distinct_tags("hashtags")).alias("tag"))


def interests(tweets: DataFrame, popular: WordList) -> DataFrame:
    """Return (user_id_str, tag, uses), excluding tags that are too popular to be informative.

    Scores are computed from this long format, where row size does not grow with author activity.
    """
    exploded = tweets.select("user_id_str", explode(tags("hashtags")).alias("tag"))
    tag_counts = exploded.groupBy("user_id_str", "tag").agg(count("*").alias("uses"))
    return popular.exclude(tag_counts, "tag", spread=["user_id_str"])


def hashtags_by_author(tweets: DataFrame) -> DataFrame:
    """Build the user hashtag table, concatenating each author's hashtags in time order as `hash`."""
    per_tweet = tweets.select(
        "user_id_str",
        struct("created_at", "id").alias("start"),
        col("hashtags").alias("hash"),
        lit(1).cast("bigint").alias("tweet_count"),
    )
    sorted_entries = sort_array(collect_list(struct("start", "hash")))
    aggregates = [
        F.min("start").alias("start"),
        array_join(sorted_entries["hash"], TAG_SEPARATOR).alias("hash"),
        F.sum("tweet_count").alias("tweet_count"),
    ]
    merged = merge_by_key(
        per_tweet, ["user_id_str"], aggregates, ["start"], octet_length("hash")
    )
    return merged.drop("start")


def common_tags(pairs: DataFrame, user_tags: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return a row per user pair (narrow, broad) and shared `tag`, with `narrow_uses`, `broad_uses`.

    Only the tags of `narrow` are probed, so it should be the user with fewer tags.
    """

    def select_tags(side: str) -> DataFrame:
        return user_tags.select(
            col("user_id_str").alias(side), "tag", col("uses").alias(f"{side}_uses")
        )

    if not hubs:
        return pairs.join(select_tags("narrow"), "narrow").join(
            select_tags("broad"), ["broad", "tag"]
        )

    # A hub may have a very large tag set, so avoid replicating all of it for every salt. That is
    # only needed for hot keys on the narrow side; on the broad side, replicate only the hot tags.
    (pairs, hot_narrow), hot_tags = run_concurrently(
        pairs.sparkSession,
        partial(stash_with_hot_keys, pairs, "oriented-pairs", "narrow"),
        partial(hot_keys, user_tags, "tag"),
    )
    probes = salted_join(
        pairs, select_tags("narrow"), "narrow", spread=["broad"], hot=hot_narrow
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        with_counts = hot_tags.with_salts(
            hubs.with_salts(df, ["broad"], "salt"), ["tag"], "by_tag"
        )
        return with_counts.withColumn("salt", least("salt", "by_tag")).drop("by_tag")

    salted = add_salt_count(probes).withColumn(
        "salt", hash_salt(col("salt"), ["narrow"])
    )
    replicated = add_salt_count(select_tags("broad")).withColumn(
        "salt", explode_salts(col("salt"))
    )
    return salted.join(replicated, ["broad", "tag", "salt"]).drop("salt")
