"""Aggregate replies and retweets by unordered user pair."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tweetloom.operators.ordering import paginate
from tweetloom.operators.skew import HotKeys, merge_by_key, hot_keys

# `uid` is the lexicographically smaller ID and `cid` is the larger one.
PAIR_KEY = ["uid", "cid"]

# Maps each interaction kind to the tweets table column that holds the target user's ID.
INTERACTION_TARGET_COLUMNS = {"reply": "replier_id_str", "retweet": "org_auth_str"}

# The columns of the tweets table that this module reads.
TWEET_COLUMNS = (
    "id",
    "id_str",
    "user_id_str",
    "content",
    "hashtags",
    "created_at",
    *INTERACTION_TARGET_COLUMNS.values(),
)

LIST_SEPARATOR = ":::"

# Columns kept for a pair's latest tweet. Their order is the sort precedence used to select it.
_LATEST_TWEET_COLUMNS = ("ts_tw", "tweet_no", "tweet_id", "tweet")


def extract_interactions(
    tweets: DataFrame, kinds: Iterable[str] = INTERACTION_TARGET_COLUMNS
) -> DataFrame:
    """Return one row per tweet and interaction `kind`, with the `target` user and the pair key."""
    targets = {kind: col(INTERACTION_TARGET_COLUMNS[kind]) for kind in kinds}
    interactions = [
        struct(lit(kind).alias("kind"), user.alias("target"))
        for kind, user in targets.items()
    ]
    user_columns = ("user_id_str", "target")
    return (
        tweets.filter(coalesce(*targets.values()).isNotNull())
        .select("*", inline(array(*interactions)))
        .filter(col("target").isNotNull())
        .withColumns({"uid": least(*user_columns), "cid": greatest(*user_columns)})
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions in one pass; `uid` is the user and `cid` the contact."""
    reversed_key = struct(col("cid").alias("uid"), col("uid").alias("cid"))
    return pairs.select(
        inline(array(struct(*PAIR_KEY), reversed_key)), *pairs.drop(*PAIR_KEY).columns
    )


def find_hubs(pairs: DataFrame, pair_count: int | None = None) -> HotKeys:
    """Find hub users: hot keys that appear in too many pairs for a single task."""
    return hot_keys(symmetrize_pairs(pairs), "uid", at_most=pair_count)


def _with_latest_tweet_columns(tweets: DataFrame) -> DataFrame:
    return tweets.withColumns(
        {
            "ts_tw": col("created_at"),
            "tweet_no": col("id_str").try_cast("bigint"),
            "tweet_id": col("id"),
            "tweet": col("content"),
        }
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from disjoint sets of tweets by kind and pair."""
    keys = ["kind", *PAIR_KEY]
    list_columns = ["tw_list", "ht_list"]
    sort_columns = ["latest.ts_tw", "latest.tweet_id"]
    sorted_summaries = sort_array(collect_list(struct(*sort_columns, *list_columns)))
    merged_df = merge_by_key(
        summaries.select(
            *keys,
            "count",
            struct(*_LATEST_TWEET_COLUMNS).alias("latest"),
            *list_columns,
        ),
        keys,
        [
            F.sum("count").alias("count"),
            F.max("latest").alias("latest"),
            *(
                array_join(sorted_summaries[name], LIST_SEPARATOR).alias(name)
                for name in list_columns
            ),
        ],
        sort_columns,
        volume=octet_length("tw_list").cast("bigint") + octet_length("ht_list"),
    )
    return merged_df.select(*keys, "count", "latest.*", *list_columns)


def summarize_pairs(
    tweets: DataFrame, kinds: Iterable[str] = INTERACTION_TARGET_COLUMNS
) -> DataFrame:
    """Aggregate the count, latest tweet, and time-ordered texts and hashtags by kind and pair."""
    tweet_summaries = extract_interactions(
        _with_latest_tweet_columns(tweets), kinds
    ).withColumns(
        {
            "count": lit(1).cast("bigint"),
            "tw_list": col("content"),
            "ht_list": col("hashtags"),
        }
    )
    return merge_summaries(tweet_summaries)


def build_pair_table(tweets: DataFrame, kind: str) -> DataFrame:
    """Build the reply or retweet pair table."""
    return select_pair_table(summarize_pairs(tweets, [kind]), kind)


def select_pair_table(summaries: DataFrame, kind: str) -> DataFrame:
    """Select the pair table for `kind` from `summarize_pairs` output, which may hold both kinds."""
    filtered_df = summaries.filter(col("kind") == kind)
    return filtered_df.select(
        *PAIR_KEY, "count", "tweet", "ts_tw", "tweet_id", "tw_list", "ht_list"
    )


def paginate_texts(tweets: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate texts and hashtags in time order, for pairs with too many to fit in one value."""
    keys = ["kind", *PAIR_KEY]
    interactions = extract_interactions(tweets).select(
        *keys, "created_at", "id", "content", "hashtags"
    )
    return paginate(interactions, keys, ["created_at", "id"], page_size).select(
        *keys,
        "page_no",
        array_min("page.created_at").alias("first_ts"),
        array_max("page.created_at").alias("last_ts"),
        col("page.content").alias("texts"),
        "page.hashtags",
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Merge `pair_activity` results from disjoint sets of tweets."""
    return activity.groupBy(*PAIR_KEY).agg(
        *(
            F.sum(f"{kind}_count").alias(f"{kind}_count")
            for kind in INTERACTION_TARGET_COLUMNS
        ),
        *(
            F.max(f"latest_{kind}").alias(f"latest_{kind}")
            for kind in INTERACTION_TARGET_COLUMNS
        ),
    )


def pair_activity(tweets: DataFrame) -> DataFrame:
    """Compute `reply_count`, `retweet_count`, `latest_reply` and `latest_retweet` for each pair.

    No lists are collected, so partial aggregation reduces even a hot pair to one small row per task.
    """
    activity_columns: dict[str, Column] = {}
    for kind in INTERACTION_TARGET_COLUMNS:
        activity_columns[f"{kind}_count"] = (col("kind") == kind).cast("bigint")
        activity_columns[f"latest_{kind}"] = when(
            col("kind") == kind, struct(*_LATEST_TWEET_COLUMNS)
        )
    return merge_activity(
        extract_interactions(_with_latest_tweet_columns(tweets)).withColumns(
            activity_columns
        )
    )
