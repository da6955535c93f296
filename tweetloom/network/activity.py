"""User activity, directed interaction counts and retweet cascades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
)

from tweetloom.friends.pairs import (
    INTERACTION_TARGET_COLUMNS,
    PAIR_KEY,
    extract_interactions,
)
from tweetloom.operators.ordering import number_within


def activity_by_user(tweets: DataFrame) -> DataFrame:
    """Count tweets, contacts, and sent and received replies and retweets per author or target."""
    author = col("user_id_str")
    reply_target = col(INTERACTION_TARGET_COLUMNS["reply"])
    retweet_target = col(INTERACTION_TARGET_COLUMNS["retweet"])
    metrics = {
        "tweet_count": (author, author),
        "replies_sent": (author, reply_target),
        "retweets_sent": (author, retweet_target),
        "replies_received": (reply_target, author),
        "retweets_received": (retweet_target, author),
    }
    events = [
        struct(
            lit(metric).alias("part"), user.alias("user_id_str"), other.alias("other")
        )
        for metric, (user, other) in metrics.items()
    ]
    return (
        tweets.select(inline(array(*events)))
        .dropna()
        .groupBy("user_id_str", "other")
        .agg(*(count_if(col("part") == metric).alias(metric) for metric in metrics))
        .groupBy("user_id_str")
        .agg(
            *(F.sum(metric).alias(metric) for metric in metrics),
            count_if(col("other") != col("user_id_str")).alias("contact_count"),
        )
        # A user's profile is embedded in their tweets and in retweets of them, but not in replies.
        .withColumn("has_profile", col("tweet_count") + col("retweets_received") > 0)
    )


def directed_counts(tweets: DataFrame) -> DataFrame:
    """Compute directed interaction counts and reciprocity for each pair of distinct users."""
    is_from_uid = col("user_id_str") == col("uid")
    outgoing = count_if(is_from_uid)
    incoming = count_if(~is_from_uid)
    return (
        extract_interactions(tweets)
        .filter(col("uid") != col("cid"))
        .groupBy(*PAIR_KEY)
        .agg(
            outgoing.alias("uid_to_cid"),
            incoming.alias("cid_to_uid"),
            (least(outgoing, incoming) / greatest(outgoing, incoming)).alias(
                "reciprocity"
            ),
            F.min("created_at").alias("first_ts"),
            F.max("created_at").alias("last_ts"),
        )
    )


def cascades(tweets: DataFrame) -> DataFrame:
    """Return each cascade's retweet and retweeter counts and first, median and last timestamps."""
    key = "retweet_id_str"
    retweets = tweets.filter(col(key).isNotNull())
    totals = retweets.groupBy(key).agg(
        F.min("org_auth_str").alias("org_auth_str"),
        count("*").alias("retweet_count"),
        count_distinct("user_id_str").alias("retweeter_count"),
        F.min("created_at").alias("first_ts"),
        F.max("created_at").alias("last_ts"),
        ceil(count("created_at") / 2).alias("place"),
    )
    timestamps = retweets.select(key, col("created_at").alias("half_ts")).dropna()
    ranked_timestamps = number_within(timestamps, [key], ["half_ts"], "place")
    originals = tweets.select(
        col("id_str").alias(key), lit(True).alias("seen")
    ).distinct()
    return (
        totals.join(originals, key, "left")
        .join(ranked_timestamps, [key, "place"], "left")
        .select(
            key,
            "org_auth_str",
            "retweet_count",
            "retweeter_count",
            "first_ts",
            "half_ts",
            "last_ts",
            isnotnull("seen").alias("original_seen"),
        )
    )
