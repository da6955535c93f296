"""Scoring jobs that read and write files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tweetloom.ingest.cleaning import deduplicate_tweets
from tweetloom.operators.word_list import WordList
from tweetloom.sources.tables import write_with_metrics, write_table
from tweetloom.text.scoring import (
    ENGLISH,
    ENGLISH_NOT_EMPTY,
    score_table,
    select_scoring_columns,
)
from tweetloom.text.validation import (
    STATUSES,
    ValidationSummary,
    compare_scores,
    read_answers,
)

log = logging.getLogger(__name__)


def write_scores(
    raw_df: DataFrame,
    stop_words: WordList,
    banned_words: WordList,
    output_path: str,
    use_fixed_rules: bool = False,
    overwrite: bool = False,
    with_authors: bool = False,
) -> DataFrame:
    """Deduplicate and score the English tweets in `raw_df`, then write and return the score table.

    `with_authors` includes the `user_id` column needed by range requests and sorts each file by
    time, so that requests for a short time range can skip most of the data.
    """
    texts = select_scoring_columns(
        deduplicate_tweets(raw_df, ENGLISH_NOT_EMPTY if use_fixed_rules else ENGLISH)
    )
    scores = score_table(texts, stop_words, banned_words, use_fixed_rules, "user_id")
    scores = (
        scores.sortWithinPartitions("epochtime")
        if with_authors
        else scores.drop("user_id")
    )
    return write_table(scores, output_path, overwrite)


def validate(
    spark: SparkSession,
    scores_path: str,
    answers_path: str,
    output_path: str,
    overwrite: bool = False,
) -> tuple[DataFrame, ValidationSummary]:
    """Compare stored scores with answer files; write the comparison and return it with a summary."""
    comparison, status_counts = write_with_metrics(
        compare_scores(
            spark.read.parquet(scores_path), read_answers(spark, answers_path)
        ),
        output_path,
        overwrite,
        **{status: count_if(col("status") == status) for status in STATUSES},
    )
    summary = ValidationSummary(
        **{status: status_counts[status] for status in STATUSES}
    )
    log.info("validation %s: %s", "passed" if summary.passed else "failed", summary)
    return comparison, summary
