"""CLI commands that read from input paths and write to output paths.

Each function's parameters after the SparkSession become the command's positional arguments, and its
keyword-only parameters become options. A command returns False to report failure without raising.
"""

from pkgutil import resolve_name
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tweetloom.catalog import get_all_queries
from tweetloom.friends import adjacency, scores
from tweetloom.friends import jobs as friend_jobs
from tweetloom.friends.pairs import build_pair_table
from tweetloom.hashtags.jobs import refresh_popular_list
from tweetloom.hashtags.usage import hashtags_by_author, interests
from tweetloom.ingest.cleaning import ValidationRules, flatten, deduplicate_tweets
from tweetloom.ingest.jobs import ingest_dump, read_raw_tweets
from tweetloom.ingest.users import get_latest_profiles
from tweetloom.keyed.cells import SEPARATOR, LineLayout
from tweetloom.keyed.jobs import bulk_load, keyed_table, send_load
from tweetloom.models import commands as models
from tweetloom.plans import incremental
from tweetloom.plans.deletions import GraphTables, deleted_id
from tweetloom.plans.graph_build import STAGES, GraphBuild
from tweetloom.sources.lines import watch_lines
from tweetloom.sources.scratch import stash
from tweetloom.sources.tables import (
    MAX_BYTES_PER_TRIGGER,
    watch_deliveries,
    write_table,
)
from tweetloom.sources.word_lists import read_word_list
from tweetloom.stored import read_stored
from tweetloom.streaming import event_time, tables
from tweetloom.text import jobs as text_jobs
from tweetloom.text.ranges import (
    top_tweets,
    summed_tfidf,
    topic_answers,
    with_stored_word_counts,
)
from tweetloom.text.validation import read_answers, sample_score_comparisons

Format = Literal["json", "parquet"]

_TWEET_STREAMS = {
    "users": tables.LatestUsers,
    "pairs": tables.PairScores,
    "hashtags": event_time.HashtagWindows,
    "replies": event_time.ReplySessions,
    "retweets": event_time.RetweetLags,
}


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    drop_empty: bool = False,
    overwrite: bool = False,
) -> None:
    """Ingest JSON Lines files into the tweets and users tables, and quarantine invalid lines."""
    ingest_dump(
        spark, source, output, overwrite, ValidationRules(allows_empty=not drop_empty)
    )


def tweets(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: Format = "json",
    overwrite: bool = False,
) -> None:
    """Write only the tweets table."""
    deduped_df = deduplicate_tweets(read_raw_tweets(spark, source, source_format))
    write_table(flatten(deduped_df), output, overwrite)


def users(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: Format = "json",
    overwrite: bool = False,
) -> None:
    """Write only the users table."""
    deduped_df = deduplicate_tweets(read_raw_tweets(spark, source, source_format))
    write_table(get_latest_profiles(deduped_df), output, overwrite)


def pairs(
    spark: SparkSession,
    kind: Literal["reply", "retweet"],
    tweets_table: str,
    output: str,
    *,
    overwrite: bool = False,
) -> None:
    """Build the reply or retweet pair table from a tweets table."""
    write_table(
        build_pair_table(spark.read.parquet(tweets_table), kind), output, overwrite
    )


def user_hashtags(
    spark: SparkSession, tweets_table: str, output: str, *, overwrite: bool = False
) -> None:
    """Build the user hashtag table from a tweets table."""
    write_table(hashtags_by_author(spark.read.parquet(tweets_table)), output, overwrite)


def friends(
    spark: SparkSession,
    reply_pairs: str,
    retweet_pairs: str,
    hashtag_table: str,
    output: str,
    *,
    popular: str,
    form: Literal["classic", "base64", "fixed"] = "classic",
    overwrite: bool = False,
) -> None:
    """Build the friend table from the two pair tables and the user hashtag table."""
    hashtags = spark.read.parquet(hashtag_table)
    popular_tags = read_word_list(spark, popular, "popular_hashtags")
    user_tags = stash(
        interests(hashtags.withColumnRenamed("hash", "hashtags"), popular_tags), "tags"
    )
    pair_tables = spark.read.parquet(reply_pairs), spark.read.parquet(retweet_pairs)
    build_table = (
        scores.fixed_friend_table if form == "fixed" else scores.classic_friend_table
    )
    friends_df = build_table(
        scores.combine_pair_tables(*pair_tables, user_tags), hashtags
    )
    if form == "base64":
        friends_df = scores.encode_texts(friends_df)
    friend_jobs.write_friend_table(friends_df, output, overwrite)


def documents(
    spark: SparkSession,
    friend_table: str,
    output: str,
    *,
    page_size: int = 0,
    overwrite: bool = False,
) -> None:
    """Group a friend table into one document per user, or into pages of a given size."""
    friends_df = spark.read.parquet(friend_table)
    if page_size > 0:
        friend_jobs.write_pages(friends_df, output, page_size, overwrite)
    else:
        write_table(adjacency.documents(friends_df), output, overwrite)


def export(
    spark: SparkSession,
    document_table: str,
    output: str,
    set_aside: str,
    *,
    overwrite: bool = False,
) -> None:
    """Export documents as delimited text files for the `load` command."""
    friend_jobs.export_documents(
        spark.read.parquet(document_table), output, set_aside, overwrite
    )


def load(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    *,
    separator: str = SEPARATOR,
    header: str = "uid,data",
    name: str | None = None,
) -> None:
    """Upsert delimited text files into a keyed table."""
    layout = LineLayout(separator, tuple(header.split(",")))
    bulk_load(source, keyed_table(spark, table), quarantine, layout, name)


def send(
    spark: SparkSession,
    source: str,
    table_name: str,
    quarantine: str,
    *,
    client: str,
    separator: str = SEPARATOR,
    header: str = "uid,data",
) -> None:
    """Load delimited files into an external store using a `module:function` table factory."""
    layout = LineLayout(separator, tuple(header.split(",")))
    send_load(spark, source, resolve_name(client), table_name, quarantine, layout)


def cells(spark: SparkSession, tweets_table: str, table: str, *, popular: str) -> None:
    """Load contacts from a tweets table into a keyed table as small cells instead of documents."""
    popular_tags = read_word_list(spark, popular, "popular_hashtags")
    tweets_df = spark.read.parquet(tweets_table)
    friend_jobs.load_contact_cells(tweets_df, popular_tags, keyed_table(spark, table))


def build(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    popular: str,
    source_format: Format = "json",
    stages: str = ",".join(STAGES),
) -> None:
    """Run or resume the full graph build, from raw tweets to the keyed table."""
    raw_df = read_raw_tweets(spark, source, source_format)
    popular_tags = read_word_list(spark, popular, "popular_hashtags")
    graph = GraphBuild(raw_df, popular_tags, output)
    graph.run(stages.split(","))
    graph.row_counts().show(truncate=False)


def merge_tweets(spark: SparkSession, source: str, table: str) -> None:
    """Merge raw tweets from Parquet into a tweets table partitioned by day, in weekly batches."""
    target_table = incremental.DailyTweets(spark, table)
    for batch_df, week in incremental.weekly_loads(
        read_raw_tweets(spark, source, "parquet")
    ):
        target_table.load(batch_df, week)


def merge_users(spark: SparkSession, new_users: str, table: str, *, name: str) -> None:
    """Merge a named batch of users into the stored users table."""
    target_table = incremental.open_users_table(spark, table)
    incremental.merge_users(target_table, spark.read.parquet(new_users), name)


def merge_pairs(spark: SparkSession, new_tweets: str, table: str, *, name: str) -> None:
    """Merge a named batch of tweets into the stored pair tables."""
    target_table = incremental.open_pairs_table(spark, table)
    incremental.merge_pairs(target_table, spark.read.parquet(new_tweets), name)


def delete(
    spark: SparkSession, source: str, graph: str, *, popular: str, name: str
) -> None:
    """Apply a named dump's delete notices to a build's tweets, pair, hashtag and friend tables."""
    records = read_raw_tweets(spark, source, "json").filter("NOT malformed")
    graph_tables = GraphTables(
        spark, graph, read_word_list(spark, popular, "popular_hashtags")
    )
    graph_tables.delete(records.select(deleted_id(records["line"])), name)


def popular_list(
    spark: SparkSession,
    tweets_table: str,
    output: str,
    *,
    popular: str,
    count: int = 100,
    overwrite: bool = False,
) -> None:
    """Write a new list of popular hashtags and show how it compares with the current one."""
    current_tags = read_word_list(spark, popular, "popular_hashtags")
    tweets_df = spark.read.parquet(tweets_table)
    refresh_popular_list(tweets_df, current_tags, output, count, overwrite).orderBy(
        "rank"
    ).show(count)


def score(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stop_words: str,
    banned_words: str,
    source_format: Format = "json",
    fixed: bool = False,
    with_authors: bool = False,
    overwrite: bool = False,
) -> None:
    """Write the censored text, impact score and topic words of every English tweet."""
    text_jobs.write_scores(
        read_raw_tweets(spark, source, source_format),
        read_word_list(spark, stop_words, "stop_words"),
        read_word_list(spark, banned_words, "banned_words"),
        output,
        fixed,
        overwrite,
        with_authors,
    )


def ranges(
    spark: SparkSession,
    wanted: Literal["topics", "words", "tweets"],
    score_table: str,
    requests: str,
    output: str,
    *,
    overwrite: bool = False,
) -> None:
    """Run a table of range queries against the output of `score --with-authors`."""
    scores_df = spark.read.parquet(score_table)
    requests_df = spark.read.parquet(requests)
    match wanted:
        case "topics":
            result_df = topic_answers(scores_df, requests_df)
        case "words":
            result_df = summed_tfidf(with_stored_word_counts(scores_df), requests_df)
        case "tweets":
            result_df = top_tweets(scores_df, requests_df, "censored")
    write_table(result_df, output, overwrite)


def validate(
    spark: SparkSession,
    score_table: str,
    answers: str,
    output: str,
    *,
    spot_checks: int = 0,
    overwrite: bool = False,
) -> bool:
    """Check that a score table matches all expected results; optionally show a random sample."""
    _, validation_result = text_jobs.validate(
        spark, score_table, answers, output, overwrite
    )
    if spot_checks:
        scores_df = spark.read.parquet(score_table)
        expected_df = read_answers(spark, answers)
        sample_score_comparisons(scores_df, expected_df, spot_checks).orderBy(
            "draw_no"
        ).show(spot_checks)
    return validation_result.passed


def stream_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    every: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
    forget_ids_after: str | None = None,
) -> None:
    """Append tweets from JSON Lines files as they arrive in a directory."""
    job = tables.DumpIngest(spark, output)
    lines = watch_lines(spark, source, max_bytes=batch_bytes)
    job.start(lines, every, forget_ids_after=forget_ids_after).awaitTermination()


def stream_load(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    every: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> None:
    """Upsert delimited files into a keyed table as they arrive in a directory."""
    lines = watch_lines(spark, source, max_bytes=batch_bytes)
    tables.KeyedLoad(spark, output).start(lines, every).awaitTermination()


def stream(
    spark: SparkSession,
    table: Literal["users", "pairs", "hashtags", "replies", "retweets"],
    source: str,
    output: str,
    *,
    every: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
    forget_ids_after: str | None = None,
) -> None:
    """Incrementally update a table as Parquet files of raw tweets arrive in a directory."""
    job = _TWEET_STREAMS[table](spark, output)
    raw_stream = watch_deliveries(spark, source, batch_bytes)
    job.start(raw_stream, every, forget_ids_after=forget_ids_after).awaitTermination()


def stream_scores(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stop_words: str,
    banned_words: str,
    every: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
    forget_ids_after: str | None = None,
) -> None:
    """Score English tweets as Parquet files of raw tweets arrive in a directory."""
    stop_word_list = read_word_list(spark, stop_words, "stop_words")
    banned_word_list = read_word_list(spark, banned_words, "banned_words")
    job = tables.TextScores(spark, output, stop_word_list, banned_word_list)
    raw_stream = watch_deliveries(spark, source, batch_bytes)
    job.start(raw_stream, every, forget_ids_after=forget_ids_after).awaitTermination()


def read(
    spark: SparkSession,
    table: str,
    *,
    output: str | None = None,
    overwrite: bool = False,
) -> None:
    """Copy any stored table, such as streaming output, to plain Parquet, or show its first rows."""
    _write_or_show(read_stored(spark, table), output, overwrite)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None = None,
    overwrite: bool = False,
) -> None:
    """Run a query over a directory of input tables and write the result or show its first rows."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}; `list` shows them all")
    _write_or_show(queries[name](spark, data_dir), output, overwrite)


def _write_or_show(df: DataFrame, output: str | None, overwrite: bool) -> None:
    if output:
        write_table(df, output, overwrite)
    else:
        df.printSchema()
        df.show()


COMMANDS = (
    build,
    ingest,
    tweets,
    users,
    pairs,
    user_hashtags,
    friends,
    documents,
    export,
    load,
    send,
    cells,
    merge_tweets,
    merge_users,
    merge_pairs,
    delete,
    popular_list,
    score,
    ranges,
    validate,
    *models.COMMANDS,
    stream_ingest,
    stream_load,
    stream_scores,
    stream,
    read,
    query,
)
