"""Hashtag popularity and reach, overall and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    unix_date,
    xxhash64,
)

from tweetloom.functions.times import utc_day, utc_week
from tweetloom.hashtags.usage import tagged
from tweetloom.operators.ordering import top_per_key, top_rows

# 2**13 registers give a standard error of 1.2%. Low-cardinality sketches are small and exact.
_SKETCH_BITS = 13


def get_top_hashtags(tweets: DataFrame, count: int = 100) -> DataFrame:
    """Return the top tags by distinct author count, then tweet count, with their `rank`."""
    usage = (
        tagged(tweets, "user_id_str")
        .groupBy("tag")
        .agg(
            count_distinct("user_id_str").alias("author_count"),
            F.count("*").alias("tweet_count"),
        )
    )
    top_tags = top_rows(
        usage, [desc("author_count"), desc("tweet_count"), "tag"], count
    )
    return top_tags.select("rank", *usage.columns)


def get_daily_trending_hashtags(tweets: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top tags by increase in distinct authors over the previous calendar day."""
    dated_tweets = tweets.dropna(subset="created_at")
    daily_counts = (
        tagged(dated_tweets, utc_day("created_at").alias("day"), "user_id_str")
        .groupBy("day", "tag")
        .agg(count_distinct("user_id_str").alias("author_count"))
    )
    previous_day_window = (
        Window.partitionBy("tag").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    with_previous = daily_counts.withColumn(
        "previous_count",
        coalesce(F.sum("author_count").over(previous_day_window), lit(0)),
    )
    gain = col("author_count") - col("previous_count")
    trending = top_per_key(
        with_previous.filter(gain > 0), ["day"], [gain.desc(), "tag"], count
    )
    return trending.select("day", "rank", "tag", "author_count", "previous_count")


def weekly_summaries(tweets: DataFrame) -> DataFrame:
    """Aggregate a tweet count and a HyperLogLog sketch of `authors` per tag and `week`."""
    dated_tweets = tweets.dropna(subset="created_at")
    # Hash the id first, because the sketch would skip an empty string.
    author_hash = xxhash64("user_id_str").alias("author")
    return (
        tagged(dated_tweets, utc_week("created_at").alias("week"), author_hash)
        .groupBy("tag", "week")
        .agg(
            F.count("*").alias("tweet_count"),
            hll_sketch_agg("author", _SKETCH_BITS).alias("authors"),
        )
    )


def estimate_reach(summaries: DataFrame, periods: Column) -> DataFrame:
    """Roll up weekly summaries into tweet counts and estimated authors per tag and `period`.

    `periods` is an array of the names of all periods that contain a summary's week.
    """
    estimate = hll_sketch_estimate(hll_union_agg("authors"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("tag", "period")
        .agg(
            F.sum("tweet_count").alias("tweet_count"),
            least(estimate, F.sum("tweet_count")).alias("author_estimate"),
        )
    )
