"""Hashtag queries over a directory of input tables. All writes go to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tweetloom.hashtags import cooccurrence, jobs, sketches, trends, usage
from tweetloom.ingest.inputs import load_clean_tweets, materialize_tweets
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.tables import write_table
from tweetloom.sources.word_lists import read_input_word_list


def user_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all of each author's hashtags into one string.

    `hash` is in chronological order and preserves case, duplicates and popular tags.
    """
    tweets = materialize_tweets(
        spark, data_dir, "id", "user_id_str", "hashtags", "created_at"
    )
    return write_table(
        usage.hashtags_by_author(tweets), new_scratch_path(spark, "user-hashtags")
    )


def user_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses per author and tag, excluding tags on the popular list."""
    popular = read_input_word_list(spark, data_dir, "popular_hashtags")
    return usage.interests(load_clean_tweets(spark, data_dir), popular)


def popular_hashtags_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 tags as a new popular list and compare them with the current one.

    Tags are ranked by distinct authors, so one high-volume account cannot make a tag popular.
    """
    current = read_input_word_list(spark, data_dir, "popular_hashtags")
    output = new_scratch_path(spark, "popular-hashtags")
    return jobs.refresh_popular_list(
        load_clean_tweets(spark, data_dir), current, output
    )


def hashtag_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trending tags for each day.

    Tags are ranked by their day-over-day increase in distinct authors. Tweets are grouped by
    creation date.
    """
    return trends.get_daily_trending_hashtags(load_clean_tweets(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs and their lift.

    One row per pair that occurs in at least two tweets. A `lift` of 1 indicates independence.
    """
    return cooccurrence.tag_pairs(load_clean_tweets(spark, data_dir))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's distinct authors per week and overall from stored weekly sketches.

    `period` is a week's Monday or `all`. `tweet_count` is exact.
    """
    summaries = trends.weekly_summaries(load_clean_tweets(spark, data_dir))
    stored = write_table(summaries, new_scratch_path(spark, "weekly-reach"))
    return trends.estimate_reach(stored, array(col("week").cast("string"), lit("all")))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author pairs whose tag sets have a Jaccard similarity of at least 0.4.

    Both authors need at least five distinct tags that are not on the popular list.
    Reported values are exact, but about 1% of pairs may be missed.
    """
    return sketches.find_similar_authors_approx(user_tag_counts(spark, data_dir))
