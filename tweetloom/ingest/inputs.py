"""Load tweets from a directory of input tables at each cleaning stage."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.ingest.cleaning import (
    GRAPH_RULES,
    ValidationRules,
    flatten,
    deduplicate_tweets,
)
from tweetloom.sources.lines import unpack_lines
from tweetloom.sources.scratch import new_scratch_path, stash
from tweetloom.sources.tables import read_input_table


def raw_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw tweet records, including duplicates and invalid rows."""
    return read_input_table(spark, data_dir, "raw_tweets")


def load_deduplicated_tweets(
    spark: SparkSession, data_dir: str, rules: ValidationRules = GRAPH_RULES
) -> DataFrame:
    """Load the first valid record for each tweet id."""
    return deduplicate_tweets(raw_tweets(spark, data_dir), rules)


def load_clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweets table without materializing it, for jobs that read it once."""
    return flatten(load_deduplicated_tweets(spark, data_dir))


def materialize_tweets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given columns of the tweets table, for jobs that read it multiple times."""
    return stash(load_clean_tweets(spark, data_dir).select(*columns), "tweets")


def write_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Write `dump_lines` to a scratch directory as gzip files and return its path."""
    lines_df = read_input_table(spark, data_dir, "dump_lines")
    return unpack_lines(lines_df, new_scratch_path(spark, "dump"), "gzip")
