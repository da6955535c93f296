"""Loaders for the English tweets in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.ingest.cleaning import ValidationRules
from tweetloom.ingest.inputs import load_deduplicated_tweets
from tweetloom.sources.word_lists import read_input_word_list
from tweetloom.text.scoring import (
    ENGLISH,
    select_scoring_columns,
    with_impact,
    with_topic_words,
)


def english_texts(
    spark: SparkSession, data_dir: str, rules: ValidationRules = ENGLISH
) -> DataFrame:
    """Load deduplicated English tweets with the columns needed for scoring."""
    return select_scoring_columns(load_deduplicated_tweets(spark, data_dir, rules))


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load English tweets and add their impact scores."""
    stop_words = read_input_word_list(spark, data_dir, "stop_words")
    return with_impact(english_texts(spark, data_dir), stop_words)


def texts_with_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load English tweets and add their topic words."""
    stop_words = read_input_word_list(spark, data_dir, "stop_words")
    return with_topic_words(english_texts(spark, data_dir), stop_words)
