"""Readers for word lists with one entry per line: stop words, banned words and popular hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_replace

from tweetloom.functions.text import rot13
from tweetloom.operators.word_list import WordList
from tweetloom.sources.tables import read_input_table

LIST_NAMES = ("stop_words", "banned_words", "popular_hashtags")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a word list into an `entry` column, accepting LF or CRLF line endings."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(regexp_replace("value", r"\r\z", "").alias("entry"))


def parse_list_entries(entries: DataFrame, list_name: str) -> DataFrame:
    """Convert each non-empty entry to a lowercase `word`, without trimming whitespace.

    The banned word list is stored ROT13-encoded so that nobody has to read it in plain text.
    """
    entry = rot13(col("entry")) if list_name == "banned_words" else col("entry")
    return entries.filter(col("entry") != "").select(lower(entry).alias("word"))


def read_word_list(spark: SparkSession, path: str, list_name: str) -> WordList:
    """Load the named word list from a text file."""
    return WordList(parse_list_entries(read_entries(spark, path), list_name))


def read_input_word_list(
    spark: SparkSession, data_dir: str, list_name: str
) -> WordList:
    """Load the named word list from its input table."""
    return WordList(
        parse_list_entries(read_input_table(spark, data_dir, list_name), list_name)
    )
