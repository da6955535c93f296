"""Streaming versions of the batch jobs. Outputs match regardless of micro-batch boundaries."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tweetloom.friends.pairs import (
    PAIR_KEY,
    TWEET_COLUMNS,
    merge_activity,
    pair_activity,
)
from tweetloom.friends.scores import score_activity
from tweetloom.ingest.cleaning import get_arrival_order_column, flatten
from tweetloom.ingest.dump import parse_lines, get_rejected_lines, validate_records
from tweetloom.ingest.users import (
    USER_COLUMNS,
    latest_sightings,
    extract_profile_snapshots,
)
from tweetloom.keyed import cells
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import BatchTable, MergeRule, UpsertTable
from tweetloom.sources.lines import with_position
from tweetloom.streaming.runner import (
    StreamJob,
    TweetJob,
    computed_once,
    first_arrivals,
    append_and_compact,
    with_new_ids,
)
from tweetloom.text.scoring import ENGLISH, score_table, select_scoring_columns

_PAIR_SCORE_COLUMNS = (
    *PAIR_KEY,
    "reply_count",
    "retweet_count",
    "intscore",
    "abs_latest",
)

LATEST_SIGHTING = MergeRule(
    "sighting", latest_sightings, lambda df: df.select(*USER_COLUMNS)
)
PAIR_ACTIVITY = MergeRule(
    "activity",
    merge_activity,
    lambda df: score_activity(df).select(*_PAIR_SCORE_COLUMNS),
)


class DumpIngest(StreamJob):
    """Ingests deduplicated tweets from a `watch_lines` JSON stream; quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tweets = BatchTable(spark, f"{folder}/tweets")
        self.rejects = BatchTable(spark, f"{folder}/rejects")

    def prepare(self, stream: DataFrame, id_ttl: str | None) -> DataFrame:
        records = validate_records(parse_lines(stream))
        return with_new_ids(records, records.filter(isnull("reason")), id_ttl)

    def process(self, batch_df: DataFrame, name: str) -> None:
        new_tweets = first_arrivals(with_position(batch_df).filter(isnull("reason")))
        with computed_once(batch_df):
            run_concurrently(
                self.spark,
                lambda: append_and_compact(self.tweets, flatten(new_tweets), name),
                lambda: append_and_compact(
                    self.rejects, get_rejected_lines(batch_df), name
                ),
            )

    def result(self) -> DataFrame:
        return self.tweets.read()


class LatestUsers(TweetJob):
    """Upserts each user's latest profile. A late-arriving snapshot never replaces a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.users = UpsertTable(
            spark, f"{folder}/users", ["user_id_str"], LATEST_SIGHTING
        )

    def narrow(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            "id", "arrival_no", "id_str", "created_at", "user", "retweeted_status"
        )

    def absorb(self, tweets: DataFrame, name: str) -> None:
        append_and_compact(
            self.users,
            latest_sightings(
                extract_profile_snapshots(tweets).dropna(subset="user_id_str")
            ),
            name,
        )

    def result(self) -> DataFrame:
        return self.users.read()


class PairScores(TweetJob):
    """Incrementally updates each user pair's counts, interaction score and latest text."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = UpsertTable(spark, f"{folder}/pairs", PAIR_KEY, PAIR_ACTIVITY)

    def narrow(self, valid_df: DataFrame) -> DataFrame:
        return flatten(valid_df, "arrival_no").select(*TWEET_COLUMNS, "arrival_no")

    def absorb(self, tweets: DataFrame, name: str) -> None:
        append_and_compact(self.pairs, pair_activity(tweets), name)

    def result(self) -> DataFrame:
        return self.pairs.read()


class TextScores(TweetJob):
    """Scores deduplicated English tweets and appends them to the score table."""

    rules = ENGLISH

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: WordList,
        banned_words: WordList,
    ):
        super().__init__(spark, folder)
        self.scores = BatchTable(spark, f"{folder}/scores")
        self._lists = stop_words, banned_words

    def narrow(self, valid_df: DataFrame) -> DataFrame:
        return select_scoring_columns(valid_df, "arrival_no")

    def absorb(self, tweets: DataFrame, name: str) -> None:
        is_single_pass = all(word_list.is_short for word_list in self._lists)
        with nullcontext() if is_single_pass else computed_once(tweets):
            append_and_compact(self.scores, score_table(tweets, *self._lists), name)

    def result(self) -> DataFrame:
        return self.scores.read()


class KeyedLoad(StreamJob):
    """Upserts delimited lines into a keyed table, regardless of file arrival order.

    The stream must come from `watch_lines` or have its own `line_no` column. Each cell keeps the
    value from its last line by position or `line_no`, and records its line count as `put_count`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: cells.LineLayout = cells.DOCUMENT_LAYOUT,
    ):
        super().__init__(spark, folder)
        self.cells = UpsertTable(
            spark, f"{folder}/cells", cells.CELL_KEY, cells.LAST_WRITE_WINS
        )
        self.rejects = BatchTable(spark, f"{folder}/rejects")
        self._layout = layout

    def process(self, batch_df: DataFrame, name: str) -> None:
        lines = batch_df if "line_no" in batch_df.columns else with_position(batch_df)
        puts = cells.lines_to_puts(lines, get_arrival_order_column(lines), self._layout)
        puts_with_count = puts.withColumn("put_count", lit(1))
        run_concurrently(
            self.spark,
            lambda: append_and_compact(
                self.cells, cells.LAST_WRITE_WINS.merge(puts_with_count), name
            ),
            lambda: append_and_compact(
                self.rejects, cells.rejected_lines(lines, self._layout), name
            ),
        )

    def result(self) -> DataFrame:
        return self.cells.read()
