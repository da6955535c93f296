"""Remove deleted tweets from the stored tables and update the derived tables.

The IDs and users of deleted tweets are first recorded in a ledger. Each table then gets a new
version, with the affected rows recomputed and all others copied over. This lets the next run
complete an interrupted one. Cleaning up earlier versions is left to your retention policy.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tweetloom.friends.pairs import (
    INTERACTION_TARGET_COLUMNS,
    PAIR_KEY,
    find_hubs,
    extract_interactions,
    select_pair_table,
    summarize_pairs,
)
from tweetloom.friends.scores import classic_friend_table, combine_pair_tables
from tweetloom.functions.encoding import from_strict_json
from tweetloom.hashtags.usage import hashtags_by_author, interests
from tweetloom.operators.skew import join_both_ends, salted_join
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import BatchTable, SnapshotTable
from tweetloom.sources.scratch import stash

_AUTHOR = "user_id_str"
_SCORES = ("intscore", "hscore", "abs_latest")


def deleted_id(line: Column) -> Column:
    """Extract the deleted tweet's ID from a dump line, or null if it is not a delete notice."""
    notice = from_strict_json(
        line, "struct<delete: struct<status: struct<id: bigint>>>"
    )
    may_be_notice = line.contains("delete") | line.contains("\\u00")
    return when(may_be_notice, notice["delete"]["status"]["id"])


class GraphTables:
    """The tweets, reply pair, retweet pair, user hashtag and friend tables under one root."""

    def __init__(self, spark: SparkSession, root: str, popular: WordList):
        self._spark, self._popular = spark, popular
        self.tweets = SnapshotTable(spark, f"{root}/tweets_table")
        self.pairs = {
            kind: SnapshotTable(spark, f"{root}/{kind}_pairs")
            for kind in INTERACTION_TARGET_COLUMNS
        }
        self.hashtags = SnapshotTable(spark, f"{root}/user_hashtags")
        self.friends = SnapshotTable(spark, f"{root}/friend_table")
        self.ledger = BatchTable(spark, f"{root}/deleted_tweets")

    def build(self, tweets: DataFrame, batch_name: str = "build") -> None:
        """Write the tweets table and the four tables derived from it."""
        self.tweets.append(tweets, batch_name)
        stored_tweets = self.tweets.read()
        summaries = stash(summarize_pairs(stored_tweets), "pair-tables")
        snapshots = {
            table: select_pair_table(summaries, kind)
            for kind, table in self.pairs.items()
        }
        self._store(
            snapshots | {self.hashtags: hashtags_by_author(stored_tweets)}, batch_name
        )
        self.friends.append(
            self._friends(*(table.read() for table in self.pairs.values())), batch_name
        )

    def delete(self, tweet_ids: DataFrame, batch_name: str) -> None:
        """Update all tables to match a build without the given tweets. Their retweets are kept.

        Steps already committed under `batch_name` are skipped.
        """
        to_delete = self.tweets.read().join(
            tweet_ids.toDF("id").distinct(), "id", "semi"
        )
        self.ledger.append(
            to_delete.select("id", _AUTHOR, *INTERACTION_TARGET_COLUMNS.values()),
            batch_name,
        )
        deleted = self.ledger.read()
        self.tweets.append(self.tweets.read().join(deleted, "id", "anti"), batch_name)

        # Filtering by author is enough: every tweet between two users is written by one of them.
        user_ids = explode(array(_AUTHOR, *INTERACTION_TARGET_COLUMNS.values())).alias(
            _AUTHOR
        )
        affected_users = deleted.select(user_ids).distinct()
        user_tweets = stash(
            salted_join(self.tweets.read(), affected_users, _AUTHOR, spread=["id"]),
            "nearby",
        )
        summaries = stash(summarize_pairs(user_tweets), "pair-tables")
        affected_pairs = extract_interactions(deleted).select(*PAIR_KEY).distinct()
        snapshots = {
            table: _replace_by_key(
                table.read(), select_pair_table(summaries, kind), affected_pairs
            )
            for kind, table in self.pairs.items()
        }
        snapshots[self.hashtags] = _replace_by_key(
            self.hashtags.read(), hashtags_by_author(user_tweets), affected_users
        )
        self._store(snapshots, batch_name)

        # An author's hashtags contribute to all of their pairs, so recompute each of those pairs.
        pairs = self.friends.read().select(*PAIR_KEY)
        joined = join_both_ends(
            pairs, deleted.groupBy(_AUTHOR).count(), find_hubs(pairs), "left"
        )
        stale_pairs = stash(
            joined.dropna(subset=["uid_count", "cid_count"], how="all")[PAIR_KEY],
            "stale",
        )
        rebuilt = self._friends(
            *(table.read().join(stale_pairs, PAIR_KEY) for table in self.pairs.values())
        )
        self.friends.append(
            _replace_by_key(self.friends.read(), rebuilt, stale_pairs), batch_name
        )

    def outcome(self, previous_friends: DataFrame) -> DataFrame:
        """Return the `action` and current scores for each pair in a previous friend table."""
        deleted = extract_interactions(self.ledger.read())
        deleted_counts = deleted.groupBy(*PAIR_KEY).agg(count_distinct("id").alias("n"))
        previous_scores = previous_friends.select(
            *PAIR_KEY, struct(*_SCORES).alias("before")
        )
        current_scores = self.friends.read().select(
            *PAIR_KEY, struct(*_SCORES).alias("now")
        )
        action = when(isnull("now"), "removed").when(
            col("now") == col("before"), "kept"
        )
        return (
            previous_scores.join(current_scores, PAIR_KEY, "left")
            .join(deleted_counts, PAIR_KEY, "left")
            .select(
                *PAIR_KEY,
                action.otherwise("updated").alias("action"),
                coalesce("n", lit(0)).alias("deleted_count"),
                "now.*",
            )
        )

    def _store(
        self, snapshots: dict[SnapshotTable, DataFrame], batch_name: str
    ) -> None:
        run_concurrently(
            self._spark,
            *(partial(table.append, df, batch_name) for table, df in snapshots.items()),
        )

    def _friends(self, replies: DataFrame, retweets: DataFrame) -> DataFrame:
        user_tags = stash(interests(self.tweets.read(), self._popular), "interests")
        combined = combine_pair_tables(replies, retweets, user_tags)
        return classic_friend_table(combined, self.hashtags.read())


def _replace_by_key(
    existing: DataFrame, rebuilt: DataFrame, keys: DataFrame
) -> DataFrame:
    """Replace the rows matching `keys` with their rebuilt rows, dropping those that have none."""
    unaffected = existing.join(keys, keys.columns, "anti")
    return unaffected.unionByName(rebuilt.join(keys, keys.columns, "semi"))
