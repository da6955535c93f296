"""Incremental loads and upserts into stored tables. Each job is safe to interrupt and rerun."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    struct,
    timestamp_seconds,
)

from tweetloom.friends.pairs import PAIR_KEY, merge_summaries, summarize_pairs
from tweetloom.functions.times import DAY, utc_day, utc_week
from tweetloom.ingest.cleaning import GRAPH_RULES, flatten, deduplicate_tweets
from tweetloom.schemas import INPUT_TABLES
from tweetloom.sources.batches import Batch, UpsertTable
from tweetloom.sources.files import glob_paths, move, unique_name
from tweetloom.sources.scratch import stash

_EPOCH = date(1970, 1, 1)


class DailyTweets:
    """The tweets table, partitioned by `created_day` and then by load.

    Loads are append-only and add each directory with a single rename, so existing rows and
    partitions without new tweets are untouched. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        empty_df = spark.createDataFrame([], INPUT_TABLES["raw_tweets"]).limit(0)
        self._empty = self._as_stored(empty_df, _EPOCH)

    def read(self) -> DataFrame:
        """Read all stored tweets, including their `created_day` and `load_week`."""
        if not glob_paths(self._spark, f"{self._path}/created_day=*"):
            return self._empty
        return (
            self._spark.read.schema(self._empty.schema).parquet(self._path).drop("load")
        )

    def load(self, raw: DataFrame, week: date) -> None:
        """Insert the valid tweets whose ID is not yet in the table, however late they arrive."""
        # A duplicate may have a different creation day, so check against every partition.
        new_tweets = deduplicate_tweets(raw).join(
            self.read().select("id"), "id", "anti"
        )
        load_id = unique_name(week.isoformat())
        staging_dir = f"{self._path}/_staging/{load_id}"
        rebalanced = self._as_stored(new_tweets, week).hint("rebalance", "created_day")
        rebalanced.write.partitionBy("created_day").parquet(staging_dir)
        for day_dir in glob_paths(self._spark, f"{staging_dir}/created_day=*"):
            move(
                self._spark,
                day_dir,
                f"{self._path}/{posixpath.basename(day_dir)}/load={load_id}",
            )

    @staticmethod
    def _as_stored(tweets: DataFrame, week: date) -> DataFrame:
        extra_columns = {"load_week": lit(week), "created_day": utc_day("created_at")}
        return flatten(tweets).withColumns(extra_columns)


def weekly_loads(raw: DataFrame) -> list[tuple[DataFrame, date]]:
    """Split raw tweets by week received into chronological (tweets, Monday) tuples.

    Weeks with no valid tweets are skipped.
    """
    weeks = (
        raw.filter(GRAPH_RULES.passes())
        .agg(collect_set(utc_week("received_at")))
        .first()[0]
    )
    loads = []
    for monday in sorted(weeks):
        start = (monday - _EPOCH).days * DAY
        received_at = col("received_at")
        bounds = [
            timestamp_seconds(lit(seconds)) for seconds in (start, start + 7 * DAY)
        ]
        loads.append(
            (raw.filter((received_at >= bounds[0]) & (received_at < bounds[1])), monday)
        )
    return loads


def open_users_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the users table maintained by `merge_users`."""
    return UpsertTable(spark, path, ["user_id_str"])


def merge_users(table: UpsertTable, users: DataFrame, batch_name: str) -> Batch:
    """Upsert the profiles that are new or strictly more recent than the stored ones."""
    updates = users.dropna(subset="user_id_str")
    if table.batches():
        # Wrapped in a struct, a null timestamp sorts first but is distinct from a missing row.
        existing = table.read().select("user_id_str", struct("ts").alias("stored"))
        is_newer = isnull("stored") | (struct("ts") > col("stored"))
        updates = (
            updates.join(existing, "user_id_str", "left")
            .filter(is_newer)
            .drop("stored")
        )
    return table.append(updates, batch_name)


def open_pairs_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table maintained by `merge_pairs`. `kind` separates reply and retweet pairs."""
    return UpsertTable(spark, path, ["kind", *PAIR_KEY])


def merge_pairs(table: UpsertTable, new_tweets: DataFrame, batch_name: str) -> Batch:
    """Merge new tweets into the affected pair summaries. Idempotent per `batch_name`."""
    if committed := table.find(batch_name):
        return committed
    updates = summarize_pairs(new_tweets)
    if table.batches():
        incoming = stash(updates, "new-pairs")
        existing = table.read().join(incoming, table.keys, "semi")
        updates = merge_summaries(existing.unionByName(incoming))
    return table.append(updates, batch_name)
