"""Streaming jobs based on event time, the time at which a tweet was created.

Tweets are excluded if their timestamp cannot be parsed or they arrive more than a day late.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tweetloom.friends.pairs import PAIR_KEY, extract_interactions
from tweetloom.functions.times import DAY, MINUTE, period_index, utc_hour
from tweetloom.hashtags.usage import tagged
from tweetloom.ingest.cleaning import flatten
from tweetloom.operators.skew import HotKeys, hot_keys, salted_join
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import BatchTable, MergeRule, UpsertTable
from tweetloom.streaming.runner import TweetJob, computed_once, append_and_compact

MAX_DELAY = DAY
CONVERSATION_GAP = 30 * MINUTE
MAX_RETWEET_LAG = DAY

_TAG_HOUR_KEY = ("window_start", "tag")

KEEP_ALL = MergeRule("every_row", lambda df: df)


def _with_timeliness(valid_df: DataFrame, *columns: str) -> DataFrame:
    lateness_cutoff = timestamp_seconds(unix_seconds("created_at") + MAX_DELAY)
    is_on_time = (
        (col("received_at") <= lateness_cutoff).eqNullSafe(True).alias("timely")
    )
    tweets = flatten(valid_df, "arrival_no", "received_at")
    return tweets.select("id", "arrival_no", "created_at", *columns, is_on_time)


def _sum_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("tweet_count", "retweet_count"))
    return counts.groupBy(*_TAG_HOUR_KEY).agg(*sum_exprs)


HOURLY_COUNTS = MergeRule("hourly_counts", _sum_counts)


class HashtagWindows(TweetJob):
    """Counts tweets and retweets per hashtag and clock hour; late tweets go to a separate table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = UpsertTable(spark, f"{folder}/hours", _TAG_HOUR_KEY, HOURLY_COUNTS)
        self.late = BatchTable(spark, f"{folder}/late")

    def narrow(self, valid_df: DataFrame) -> DataFrame:
        return _with_timeliness(valid_df, "received_at", "hashtags", "org_auth_str")

    def absorb(self, tweets: DataFrame, name: str) -> None:
        tag_occurrences = tagged(
            tweets.filter("timely"),
            utc_hour("created_at").alias("window_start"),
            lit(1).alias("tweet_count"),
            isnotnull("org_auth_str").cast("int").alias("retweet_count"),
        )
        with computed_once(tweets):
            run_concurrently(
                self.spark,
                lambda: append_and_compact(
                    self.hours, _sum_counts(tag_occurrences), name
                ),
                lambda: append_and_compact(
                    self.late, tweets.filter(~col("timely")).drop("timely"), name
                ),
            )

    def result(self) -> DataFrame:
        return self.hours.read()


def merge_conversations(spans: DataFrame) -> DataFrame:
    """Sessionize each user pair's replies by merging intervals at most `CONVERSATION_GAP` apart.

    Intervals that start in the same 30-minute bucket always merge, so they are pre-aggregated
    before the shuffle. The window then sees at most one row per bucket, even for very active pairs.
    """

    def aggregate_spans(df: DataFrame, group_key: Column) -> DataFrame:
        aggregated_df = df.groupBy(*PAIR_KEY, group_key.alias("part")).agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("reply_count").alias("reply_count"),
            F.sum("by_uid").alias("by_uid"),
        )
        return aggregated_df.drop("part")

    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("start_ts")
    previous_end = F.max("end_ts").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_seconds("start_ts") - unix_seconds(previous_end) > CONVERSATION_GAP
    )
    sessionized_df = (
        aggregate_spans(spans, period_index("start_ts", CONVERSATION_GAP))
        .withColumn("opens", is_new_session)
        .withColumn("conversation", count_if("opens").over(pair_window))
    )
    return aggregate_spans(sessionized_df, col("conversation"))


def _with_two_way(spans: DataFrame) -> DataFrame:
    is_two_way = (col("by_uid") > 0) & (col("by_uid") < col("reply_count"))
    return spans.withColumn("two_way", is_two_way).drop("by_uid")


CONVERSATIONS = MergeRule("conversations", merge_conversations, _with_two_way)


class ReplySessions(TweetJob):
    """Groups the replies between two users into sessions. A late reply may merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = [*PAIR_KEY, "start_ts"]
        self.sessions = UpsertTable(spark, f"{folder}/sessions", keys, CONVERSATIONS)

    def narrow(self, valid_df: DataFrame) -> DataFrame:
        return _with_timeliness(valid_df, "user_id_str", "replier_id_str")

    def absorb(self, tweets: DataFrame, name: str) -> None:
        replies = extract_interactions(tweets.filter("timely"), ["reply"]).select(
            *PAIR_KEY,
            col("created_at").alias("start_ts"),
            col("created_at").alias("end_ts"),
            lit(1).alias("reply_count"),
            (col("user_id_str") == col("uid")).cast("int").alias("by_uid"),
        )
        append_and_compact(self.sessions, merge_conversations(replies), name)

    def result(self) -> DataFrame:
        return self.sessions.read()


class RetweetLags(TweetJob):
    """Joins retweets to originals created up to a day earlier, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matches = BatchTable(spark, f"{folder}/matches")
        # Sorted by event time so that a batch can skip files more than a day outside its range.
        self._seen = UpsertTable(spark, f"{folder}/seen", ["second", "id"], KEEP_ALL)

    def narrow(self, valid_df: DataFrame) -> DataFrame:
        return _with_timeliness(valid_df, "id_str", "user_id_str", "retweet_id_str")

    def absorb(self, tweets: DataFrame, name: str) -> None:
        timestamped_df = tweets.filter("timely").withColumn(
            "second", unix_seconds("created_at")
        )
        on_time_df = timestamped_df.drop("timely", "created_at")
        batch = append_and_compact(self._seen, on_time_df, name)
        new_df = self.spark.read.schema(on_time_df.schema).parquet(batch.folder)
        time_bounds = new_df.agg(
            F.min("second") - MAX_RETWEET_LAG, F.max("second") + MAX_RETWEET_LAG
        )
        candidates_df = self._seen.versions(batch.version).filter(
            col("second").between(*time_bounds.first())
        )
        previous_df = candidates_df.filter(col("version") < batch.version)

        skewed_keys = hot_keys(
            candidates_df.dropna(subset="retweet_id_str"), "retweet_id_str"
        )
        append_and_compact(
            self.matches,
            _join_retweets_to_originals(new_df, candidates_df, skewed_keys).union(
                _join_retweets_to_originals(previous_df, new_df, skewed_keys)
            ),
            name,
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _join_retweets_to_originals(
    retweets: DataFrame, originals: DataFrame, skewed_keys: HotKeys
) -> DataFrame:
    projected_retweets = retweets.select(
        "retweet_id_str", "id", "user_id_str", "second"
    )
    projected_originals = originals.select("id_str", "id", "user_id_str", "second")
    joined_df = salted_join(
        projected_retweets.toDF("id_str", "retweet_id", "retweeter", "repeated"),
        projected_originals.toDF("id_str", "original_id", "author", "written"),
        "id_str",
        spread=["retweet_id"],
        hot=skewed_keys,
    )
    lag = col("repeated") - col("written")
    return joined_df.filter(lag.between(0, MAX_RETWEET_LAG)).select(
        "retweet_id", "original_id", "retweeter", "author", lag.alias("lag_seconds")
    )
