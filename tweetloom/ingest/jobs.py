"""Ingest jobs that read and write files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tweetloom.functions.times import utc_text
from tweetloom.ingest.cleaning import (
    GRAPH_RULES,
    ValidationRules,
    flatten,
    deduplicate_tweets,
)
from tweetloom.ingest.dump import parse_lines, get_rejected_lines, validate_records
from tweetloom.ingest.users import USER_COLUMNS, get_latest_profiles
from tweetloom.schemas import INPUT_TABLES
from tweetloom.session import run_concurrently
from tweetloom.sources.csv_files import read_csv, write_csv
from tweetloom.sources.files import require_writable
from tweetloom.sources.lines import read_lines, with_line_no
from tweetloom.sources.scratch import stash, stash_with_metrics
from tweetloom.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The output tables of an ingest, read back from storage, and the rejected line counts."""

    tweets: DataFrame
    users: DataFrame
    rejects: DataFrame
    malformed_lines: int
    invalid_records: int


def read_raw_tweets(
    spark: SparkSession, source_path: str, file_format: str
) -> DataFrame:
    """Read raw tweets from "json" lines (plain or compressed) or a collector's "parquet" files."""
    if file_format == "json":
        return parse_lines(read_lines(spark, source_path))
    if file_format == "parquet":
        return spark.read.schema(INPUT_TABLES["raw_tweets"]).parquet(source_path)
    raise ValueError(f"unknown format {file_format!r}")


def ingest_dump(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    overwrite: bool = False,
    rules: ValidationRules = GRAPH_RULES,
    line_end: str | None = None,
) -> IngestResult:
    """Ingest a directory or glob of JSON Lines files into `tweets`, `users` and `rejects` tables.

    The tables are written under `output_path`. The dump is decompressed and parsed only once.
    Deduplication keeps each tweet's first valid record, by file name and position in the file.
    """
    paths = [f"{output_path}/{table}" for table in ("tweets", "users", "rejects")]
    require_writable(spark, overwrite, *paths)
    records_df, metrics = stash_with_metrics(
        validate_records(parse_lines(read_lines(spark, source_path, line_end)), rules),
        "records",
        malformed=count_if("malformed"),
        invalid=count_if(~col("malformed") & col("reason").isNotNull()),
    )
    log.info("%(rows)d lines: %(malformed)d malformed, %(invalid)d invalid", metrics)
    deduplicated_df = deduplicate_tweets(records_df, rules)
    tables = run_concurrently(
        spark,
        lambda: write_table(flatten(deduplicated_df), paths[0], overwrite),
        lambda: write_table(get_latest_profiles(deduplicated_df), paths[1], overwrite),
        lambda: write_table(get_rejected_lines(records_df), paths[2], overwrite),
    )
    return IngestResult(*tables, metrics["malformed"], metrics["invalid"])


def scan_dump(
    spark: SparkSession,
    source_path: str,
    quarantine_path: str,
    line_end: str | None = None,
) -> DataFrame:
    """Parse every non-blank line of a dump, keyed by `line_no`, without validating it.

    The raw text of malformed lines is written to `quarantine_path`.
    """
    parsed_df = parse_lines(with_line_no(read_lines(spark, source_path, line_end)))
    records_df = stash(
        parsed_df.withColumn("line", when(col("malformed"), col("line"))), "records"
    )
    write_table(
        records_df.filter("malformed").select("line_no", "file_name", "line"),
        quarantine_path,
    )
    return records_df.drop("file_name", "line")


def export_users_csv(
    users_df: DataFrame, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Write the users table as headerless CSV with UTC timestamps, then read it back."""
    write_csv(
        users_df.select(*USER_COLUMNS).withColumn("ts", utc_text("ts")),
        output_path,
        overwrite,
    )
    return read_csv(users_df.sparkSession, output_path, len(USER_COLUMNS))
