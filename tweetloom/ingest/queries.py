"""Ingest queries over a directory of input tables. All writes go to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.ingest import audit, dump, jobs, users
from tweetloom.ingest.cleaning import ValidationRules, flatten
from tweetloom.ingest.inputs import (
    load_clean_tweets,
    write_dump_files,
    load_deduplicated_tweets,
    raw_tweets,
    materialize_tweets,
)
from tweetloom.sources.lines import restore_line_numbers
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.tables import read_input_table, write_table


def tweets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated, deduplicated and flattened tweets table that all graph jobs read.

    One row per `id`, from its first valid record. `hashtags` is comma-separated, `replier_id_str`
    is the user being replied to and `org_auth_str` is the retweeted user. An unparseable
    `created_at` becomes null.
    """
    return write_table(
        load_clean_tweets(spark, data_dir), new_scratch_path(spark, "tweets")
    )


def tweets_table_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tweets table, also rejecting records with an empty `text` or `created_at`."""
    deduplicated_df = load_deduplicated_tweets(
        spark, data_dir, ValidationRules(allows_empty=False)
    )
    return write_table(flatten(deduplicated_df), new_scratch_path(spark, "tweets"))


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users table with the latest profile of every author and retweeted author.

    One row per `user_id_str`. Name and description both come from the tweet `tweet_id_str`,
    observed at `ts`; missing values are not filled from older tweets.
    """
    profiles_df = users.get_latest_profiles(load_deduplicated_tweets(spark, data_dir))
    return write_table(profiles_df, new_scratch_path(spark, "users"))


def users_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users table as headerless CSV and read it back losslessly.

    `_c0` to `_c4` are the table's columns as strings. Nulls and empty strings remain distinct.
    """
    profiles_df = users.get_latest_profiles(load_deduplicated_tweets(spark, data_dir))
    return jobs.export_users_csv(profiles_df, new_scratch_path(spark, "users-csv"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's profile with its validity interval (SCD Type 2).

    One row per user and `version_no`. `valid_to` is the start of the next version, or null for the
    current one. Snapshots without a timestamp are excluded.
    """
    return users.build_profile_versions(load_deduplicated_tweets(spark, data_dir))


def dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a gzipped JSON dump and return the tweets table; users and rejects are also written.

    `dump_lines` is written out as files first, so this runs the same job as the `ingest`
    command.
    """
    source_path = write_dump_files(spark, data_dir)
    return jobs.ingest_dump(
        spark, source_path, new_scratch_path(spark, "ingest"), line_end="\n"
    ).tweets


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-blank line of a dump with the tweet schema and flag malformed lines.

    One row per `line_no`. A `malformed` line has null in all tweet columns. Nothing is validated or
    deduplicated.
    """
    source_path = write_dump_files(spark, data_dir)
    records_df = jobs.scan_dump(
        spark, source_path, new_scratch_path(spark, "malformed"), line_end="\n"
    )
    renumbered_df = restore_line_numbers(
        records_df, read_input_table(spark, data_dir, "dump_lines")
    )
    return renumbered_df.select(*records_df.columns)


def dump_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path and JSON type in a dump to detect schema drift before loading.

    An example `path` is `entities.hashtags[].text`. A path with multiple rows has conflicting
    types, and `line_count` shows how often each occurs.
    """
    return dump.profile_schema(read_input_table(spark, data_dir, "dump_lines"))


def tweet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that fail validation and quarantine their full rows.

    One row per `arrival_no`; `reason` names the first failed check.
    """
    rejected_df = audit.find_invalid_records(raw_tweets(spark, data_dir))
    quarantined_df = write_table(rejected_df, new_scratch_path(spark, "quarantine"))
    return quarantined_df.select("arrival_no", "id", "lang", "reason")


def repeated_tweet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated tweets and whether their records differ in text or counts.

    `row_count` includes exact replays; `delivery_count` does not. Only valid records are counted.
    """
    return audit.find_duplicate_records(raw_tweets(spark, data_dir))


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per language before and after cleaning.

    One row for each listed code, even if no tweet has it, and one for all `other` values.
    """
    return audit.coverage_by_language(raw_tweets(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by day to show how much data a lateness threshold would drop."""
    return audit.delays_by_day(load_deduplicated_tweets(spark, data_dir))


def tweets_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest rows of the materialized tweets table."""
    tweets_df = materialize_tweets(
        spark, data_dir, "id", "user_id_str", "created_at", "content"
    )
    return audit.get_earliest_tweets(tweets_df)
