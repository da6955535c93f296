"""Builds and merges over a directory of input tables. Outputs go to the scratch directory."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tweetloom.friends.jobs import write_changes
from tweetloom.friends.pairs import TWEET_COLUMNS
from tweetloom.friends.scores import score_pairs
from tweetloom.ingest.cleaning import flatten, deduplicate_tweets
from tweetloom.ingest.dump import parse_lines
from tweetloom.ingest.inputs import load_deduplicated_tweets, raw_tweets
from tweetloom.ingest.users import get_latest_profiles
from tweetloom.plans import incremental
from tweetloom.plans.deletions import GraphTables, deleted_id
from tweetloom.plans.graph_build import GraphBuild, stages_until
from tweetloom.session import run_concurrently
from tweetloom.sources.scratch import new_scratch_path, stash
from tweetloom.sources.tables import read_input_table
from tweetloom.sources.word_lists import read_input_word_list

NEW_DELIVERY_FROM = datetime(2023, 1, 9, tzinfo=UTC)


def _tweets_with_is_new(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    """Load the tweets and flag those received at or after `cutoff` as `is_new`."""
    tweets = flatten(load_deduplicated_tweets(spark, data_dir), "received_at")
    is_new = (col("received_at") >= lit(cutoff)).alias("is_new")
    return stash(tweets.select(*TWEET_COLUMNS, is_new), "tweets")


def graph_build_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial graph build, resume it, and return the row count of each stage.

    The second run skips the five finished stages and builds only the remaining four.
    """
    popular = read_input_word_list(spark, data_dir, "popular_hashtags")
    make_build = partial(
        GraphBuild,
        raw_tweets(spark, data_dir),
        popular,
        new_scratch_path(spark, "graph"),
    )
    make_build().run(stages_until("user_hashtags"))
    resumed = make_build()
    resumed.run()
    return resumed.row_counts()


def tweets_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tweets week by week, replay the last load, and return the day-partitioned table.

    A late-arriving tweet goes to the partition of its creation day. `load_week` is the Monday of
    the weekly load that inserted it.
    """
    table = incremental.DailyTweets(spark, new_scratch_path(spark, "daily-tweets"))
    loads = incremental.weekly_loads(raw_tweets(spark, data_dir))
    for weekly_tweets, week in loads + loads[-1:]:
        table.load(weekly_tweets, week)
    return table.read().select(
        "id",
        "user_id_str",
        "content",
        "hashtags",
        "created_at",
        "created_day",
        "load_week",
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table after upserting a new dump. Older profiles never replace newer ones.

    `action` is inserted, updated or kept.
    """
    table = incremental.open_users_table(spark, new_scratch_path(spark, "users"))
    incremental.merge_users(
        table,
        get_latest_profiles(load_deduplicated_tweets(spark, data_dir)),
        "collected",
    )
    dump_tweets = deduplicate_tweets(
        parse_lines(read_input_table(spark, data_dir, "dump_lines"))
    )
    batch = incremental.merge_users(table, get_latest_profiles(dump_tweets), "dump")
    return table.outcome(batch.version)


def pair_tables_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_DELIVERY_FROM
) -> DataFrame:
    """Return the pair tables after merging in the tweets received at or after `cutoff`.

    Returns one row per `kind` and pair; `action` is inserted, updated or kept. The merge does not
    rescan the old tweets.
    """
    tweets = _tweets_with_is_new(spark, data_dir, cutoff)
    table = incremental.open_pairs_table(spark, new_scratch_path(spark, "pairs"))
    incremental.merge_pairs(table, tweets.filter(~col("is_new")), "old")
    batch = incremental.merge_pairs(table, tweets.filter("is_new"), "new")
    return table.outcome(batch.version).select(
        *table.keys, "count", "tweet", "ts_tw", "tweet_id", "action"
    )


def friend_table_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_DELIVERY_FROM
) -> DataFrame:
    """Return pairs whose scores or latest text change with tweets received at or after `cutoff`.

    `hscore` can also change because of either user's other tweets. The users whose documents are
    stale are written out as well.
    """
    tweets = _tweets_with_is_new(spark, data_dir, cutoff)
    popular = read_input_word_list(spark, data_dir, "popular_hashtags")
    old_scores, new_scores = run_concurrently(
        spark,
        lambda: score_pairs(tweets.filter(~col("is_new")), popular),
        lambda: score_pairs(tweets, popular),
    )
    return write_changes(old_scores, new_scores, new_scratch_path(spark, "changes"))


def tweet_deletions_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the friend table from a dump, apply the dump's delete notices, and report the changes.

    Returns one row per original pair; `action` is removed, updated or kept. A pair's hashtag score
    can drop even if none of its own tweets were deleted (`deleted_count` is 0).
    """
    parsed = parse_lines(read_input_table(spark, data_dir, "dump_lines")).filter(
        "NOT malformed"
    )
    records = stash(
        parsed.withColumn("deletes", deleted_id(col("line"))).drop("line"), "records"
    )
    popular = read_input_word_list(spark, data_dir, "popular_hashtags")
    tables = GraphTables(spark, new_scratch_path(spark, "graph"), popular)
    tables.build(flatten(deduplicate_tweets(records)))
    previous_friends = tables.friends.read()
    tables.delete(records.select("deletes"), "notices")
    return tables.outcome(previous_friends)
