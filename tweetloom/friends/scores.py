"""Build the friend table by scoring user pairs on their interactions and shared hashtags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    log,
    struct,
    when,
)

from tweetloom.friends.pairs import PAIR_KEY, find_hubs, symmetrize_pairs, pair_activity
from tweetloom.functions.encoding import base64_line
from tweetloom.hashtags.usage import common_tags, interests
from tweetloom.operators.skew import HotKeys, hot_keys, join_both_ends
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.scratch import stash, stash_with_metrics

# Shared hashtags raise the score only when their total usage count exceeds this threshold.
_SHARED_TAG_USES_THRESHOLD = 10

# The hashtags of this many tweets are roughly the same size as the rest of a friend table row.
_TWEETS_PER_ROW = 50

_LIST_COLUMNS = ("rp_htlist", "rt_htlist", "rt_twlist", "rp_twlist")


def interaction_score() -> Column:
    """Compute `intscore` from a pair's activity. A reply has twice the weight of a retweet."""
    return log(1 + 2 * col("reply_count") + col("retweet_count")).alias("intscore")


def latest_tweet(by_time: bool = False) -> Column:
    """Select a pair's latest reply or retweet by ID, or by timestamp then ID if `by_time`."""
    sort_fields = ("ts_tw", "tweet_id") if by_time else ("tweet_id",)
    reply = col("latest_reply")
    retweet = col("latest_retweet")

    def get_sort_key(tweet: Column) -> Column:
        return struct(*(tweet[field].alias(field) for field in sort_fields))

    # Nulls sort first, so a missing reply or retweet, or one with no timestamp, compares as oldest.
    return when(get_sort_key(reply) > get_sort_key(retweet), reply).otherwise(retweet)


def score_activity(activity: DataFrame) -> DataFrame:
    """Add `intscore` and `abs_latest`, the text of the latest tweet, to pair activity."""
    return activity.select(
        "*", interaction_score(), latest_tweet()["tweet"].alias("abs_latest")
    )


def shared_tags(pairs: DataFrame, user_tags: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return (uid, cid, tag, uid_uses, cid_uses) for each tag in both users' `interests`.

    Each pair expands to one intermediate row per tag of the user with fewer tags.
    """
    tag_counts = user_tags.groupBy("user_id_str").agg(count("*").alias("tags"))
    uid_is_smaller_side = col("uid_tags") <= col("cid_tags")
    oriented_pairs = join_both_ends(pairs.select(*PAIR_KEY), tag_counts, hubs).select(
        when(uid_is_smaller_side, col("uid")).otherwise(col("cid")).alias("narrow"),
        when(uid_is_smaller_side, col("cid")).otherwise(col("uid")).alias("broad"),
    )
    usage_structs = [
        struct(col(side).alias("user"), col(f"{side}_uses").alias("uses"))
        for side in ("narrow", "broad")
    ]
    uid_usage = least(*usage_structs)
    cid_usage = greatest(*usage_structs)
    return common_tags(oriented_pairs, user_tags, hubs).select(
        uid_usage["user"].alias("uid"),
        cid_usage["user"].alias("cid"),
        "tag",
        uid_usage["uses"].alias("uid_uses"),
        cid_usage["uses"].alias("cid_uses"),
    )


def with_hashtag_score(
    pairs: DataFrame, user_tags: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add `hscore`, which starts at 1 and increases with both users' usage of their shared tags."""
    excess_usage = (
        shared_tags(pairs, user_tags, hubs)
        .groupBy(*PAIR_KEY)
        .agg(
            (
                F.sum(col("uid_uses") + col("cid_uses")) - _SHARED_TAG_USES_THRESHOLD
            ).alias("surplus")
        )
        .filter(col("surplus") > 0)
    )
    hscore = 1 + log(1 + coalesce("surplus", lit(0)))
    return (
        pairs.join(excess_usage, PAIR_KEY, "left")
        .withColumn("hscore", hscore)
        .drop("surplus")
    )


def score_pairs(tweets: DataFrame, popular_tags: WordList) -> DataFrame:
    """Compute each pair's scores and latest text directly from tweets, without collecting lists."""
    (activity, metrics), user_tags = run_concurrently(
        tweets.sparkSession,
        lambda: stash_with_metrics(pair_activity(tweets), "pair-activity"),
        lambda: stash(interests(tweets, popular_tags), "interests"),
    )
    hubs = find_hubs(activity, metrics["rows"])
    return with_hashtag_score(score_activity(activity), user_tags, hubs)


def combine_pair_tables(
    replies: DataFrame,
    retweets: DataFrame,
    user_tags: DataFrame,
    pair_count: int | None = None,
) -> DataFrame:
    """Merge both pair tables into one scored friend table row per pair, without user hashtags.

    Scores are computed on the IDs alone, and the texts are joined last. Passing `pair_count`, the
    total row count of both tables, may allow hub detection to be skipped.
    """

    def rename_columns(df: DataFrame, kind: str, prefix: str) -> DataFrame:
        return df.select(
            *PAIR_KEY,
            col("count").alias(f"{kind}_count"),
            struct("ts_tw", "tweet_id", "tweet").alias(f"latest_{kind}"),
            col("tw_list").alias(f"{prefix}_twlist"),
            col("ht_list").alias(f"{prefix}_htlist"),
        )

    union_df = rename_columns(replies, "reply", "rp").unionByName(
        rename_columns(retweets, "retweet", "rt"), True
    )
    agg_exprs = (
        any_value(name, True).alias(name) for name in union_df.drop(*PAIR_KEY).columns
    )
    merged_df = (
        union_df.groupBy(*PAIR_KEY)
        .agg(*agg_exprs)
        .fillna(0, ["reply_count", "retweet_count"])
    )
    scored_pairs = with_hashtag_score(
        merged_df, user_tags, find_hubs(union_df, pair_count)
    )
    return score_activity(scored_pairs).withColumns(
        {"rp_tw": col("latest_reply.tweet"), "rt_tw": col("latest_retweet.tweet")}
    )


def with_user_hashtags(pairs: DataFrame, user_hashtags: DataFrame) -> DataFrame:
    """Add each user's hashtag string, as `uid_hash` and `cid_hash`.

    The string repeats for every contact, so hot keys are detected by contact count times tweet count.
    """
    contact_counts = symmetrize_pairs(pairs).select("uid", lit(1), lit(0))
    tweet_counts = user_hashtags.select("user_id_str", lit(0), "tweet_count")
    estimated_size = F.sum("contacts") * (1 + F.sum("tweets") / _TWEETS_PER_ROW)
    hot_users = hot_keys(
        contact_counts.union(tweet_counts).toDF("user", "contacts", "tweets"),
        "user",
        size=estimated_size,
    )
    hashtags = user_hashtags.select("user_id_str", "hash")
    return join_both_ends(pairs, hashtags, hot_users, "left", fans_out=True)


def classic_friend_table(combined: DataFrame, user_hashtags: DataFrame) -> DataFrame:
    """Build the friend table in the format that existing consumers expect.

    The latest text is chosen by tweet ID only, and each hash column holds the other user's hashtags.
    """
    return with_user_hashtags(combined, user_hashtags).select(
        *PAIR_KEY,
        "intscore",
        col("cid_hash").alias("uid_hash"),
        col("uid_hash").alias("cid_hash"),
        "rp_tw",
        "rt_tw",
        "abs_latest",
        *_LIST_COLUMNS,
        "hscore",
    )


def fixed_friend_table(scored: DataFrame, user_hashtags: DataFrame) -> DataFrame:
    """Build the friend table with the latest tweet by timestamp and each user's own hashtags."""
    latest = latest_tweet(by_time=True)
    return with_user_hashtags(scored, user_hashtags).select(
        *PAIR_KEY,
        "intscore",
        "hscore",
        "uid_hash",
        "cid_hash",
        latest["tweet"].alias("abs_latest"),
        latest["ts_tw"].alias("latest_ts"),
        latest["tweet_id"].alias("latest_id"),
    )


def encode_texts(friends: DataFrame) -> DataFrame:
    """Base64-encode the friend table's free text so that line-based loaders can parse it safely."""
    passthrough_columns = (
        *PAIR_KEY,
        "intscore",
        "uid_hash",
        "cid_hash",
        "rp_tw",
        "rt_tw",
        "hscore",
    )
    text_columns = ("rp_tw", "rt_tw", "abs_latest", *_LIST_COLUMNS)
    return friends.select(
        *passthrough_columns,
        *(base64_line(name).alias(f"{name}64") for name in text_columns),
    )


def changed_pairs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return pairs in `new_df` that are missing from `old_df` or have different scores or text."""
    tracked_columns = ("intscore", "hscore", "abs_latest")
    old_values = old_df.select(*PAIR_KEY, struct(*tracked_columns).alias("old"))
    joined_df = new_df.join(old_values, PAIR_KEY, "left")
    return joined_df.filter(~struct(*tracked_columns).eqNullSafe(col("old"))).select(
        *PAIR_KEY,
        when(isnull("old"), "inserted").otherwise("updated").alias("action"),
        col("old.intscore").alias("old_intscore"),
        col("old.hscore").alias("old_hscore"),
        *tracked_columns,
    )
