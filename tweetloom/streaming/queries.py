"""Queries that replay input tables through streaming jobs, writing to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.ingest.inputs import raw_tweets
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.tables import read_input_table
from tweetloom.sources.word_lists import read_input_word_list
from tweetloom.streaming.event_time import HashtagWindows, ReplySessions, RetweetLags
from tweetloom.streaming.replay import replay_lines, replay_rows
from tweetloom.streaming.tables import (
    DumpIngest,
    KeyedLoad,
    LatestUsers,
    PairScores,
    TextScores,
)


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tweets table by cleaning JSON files as they arrive.

    The final table matches the output of `dump_ingest`.
    """
    job = DumpIngest(spark, new_scratch_path(spark, "dump-stream"))
    return replay_lines(read_input_table(spark, data_dir, "dump_lines"), job)


def stream_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the users table incrementally as tweets arrive."""
    job = LatestUsers(spark, new_scratch_path(spark, "user-stream"))
    return replay_rows(raw_tweets(spark, data_dir), job)


def stream_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user pair's counts, interaction score and latest text as tweets arrive."""
    job = PairScores(spark, new_scratch_path(spark, "pair-stream"))
    return replay_rows(raw_tweets(spark, data_dir), job)


def stream_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censor and score English tweets as they arrive."""
    word_lists = (
        read_input_word_list(spark, data_dir, name)
        for name in ("stop_words", "banned_words")
    )
    job = TextScores(spark, new_scratch_path(spark, "score-stream"), *word_lists)
    scores = replay_rows(raw_tweets(spark, data_dir), job)
    return scores.select("id", "epochtime", "censored", "impact_score")


def stream_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delimited lines into a keyed table as they arrive.

    Returns one row per row key, with the `line_no` of its current value and its input line count.
    """
    job = KeyedLoad(spark, new_scratch_path(spark, "load-stream"))
    cells = replay_rows(read_input_table(spark, data_dir, "load_lines"), job)
    return cells.select("row_key", "cell_value", "line_no", "put_count")


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtag usage in hourly event-time windows, excluding tweets over a day late.

    Returns one row per `window_start` and `tag`, including windows that are still open.
    """
    job = HashtagWindows(spark, new_scratch_path(spark, "hashtag-stream"))
    return replay_rows(raw_tweets(spark, data_dir), job)


def stream_reply_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the replies between each pair of users as they arrive.

    A session ends after more than 30 minutes of inactivity. It is `two_way` if both users replied.
    """
    job = ReplySessions(spark, new_scratch_path(spark, "reply-stream"))
    return replay_rows(raw_tweets(spark, data_dir), job)


def stream_retweet_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join retweets to their originals as either side arrives, and compute the lag.

    Returns one row per retweet created within a day of its original.
    """
    job = RetweetLags(spark, new_scratch_path(spark, "retweet-stream"))
    return replay_rows(raw_tweets(spark, data_dir), job)
