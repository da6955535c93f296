"""Text queries over a directory of input tables. Any files are written to the scratch directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tweetloom.functions.arrays import tally
from tweetloom.ingest.dump import parse_lines
from tweetloom.ingest.inputs import write_dump_files, raw_tweets
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.lines import read_lines, write_lines
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.tables import read_input_table
from tweetloom.sources.word_lists import (
    LIST_NAMES,
    read_input_word_list,
    parse_list_entries,
    read_entries,
)
from tweetloom.text import jobs, ranges, scoring, statistics, validation
from tweetloom.text.inputs import english_texts, scored_texts, texts_with_topic_words


def _stop_words(spark: SparkSession, data_dir: str) -> WordList:
    return read_input_word_list(spark, data_dir, "stop_words")


def _banned_words(spark: SparkSession, data_dir: str) -> WordList:
    return read_input_word_list(spark, data_dir, "banned_words")


def word_lists_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three word list files in the normalized form used for matching.

    Returns one row per list and lowercase `word`, with its number of entries. Banned words are
    decoded.
    """

    def load_word_list(list_name: str) -> DataFrame:
        path = new_scratch_path(spark, list_name)
        write_lines(read_input_table(spark, data_dir, list_name), path)
        return parse_list_entries(read_entries(spark, path), list_name).withColumn(
            "list_name", lit(list_name)
        )

    words = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(load_word_list, name) for name in LIST_NAMES)
        ),
    )
    return words.groupBy("list_name", "word").agg(count("*").alias("entry_count"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the score table: censored text, impact score and word counts per English tweet.

    `freqmap` is a JSON object mapping topic words to counts. `impact_score` is null if any of the
    three audience counts is null.
    """
    word_lists = _stop_words(spark, data_dir), _banned_words(spark, data_dir)
    return jobs.write_scores(
        raw_tweets(spark, data_dir), *word_lists, new_scratch_path(spark, "scores")
    )


def text_scores_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tweets with whole URLs removed, only whole tokens masked and empty records dropped."""
    texts = english_texts(spark, data_dir, scoring.ENGLISH_NOT_EMPTY)
    censored_df = scoring.with_censored(
        texts, _banned_words(spark, data_dir), whole_tokens=True
    )
    scored_df = scoring.with_impact(
        censored_df, _stop_words(spark, data_dir), whole_urls=True
    )
    return scored_df.select("id", "censored", "word_count", "impact_score")


def scoring_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweets whose score or censored text would change under the fixed rules."""
    word_lists = _stop_words(spark, data_dir), _banned_words(spark, data_dir)
    classic_scores = scoring.score_table(english_texts(spark, data_dir), *word_lists)
    non_empty_texts = english_texts(spark, data_dir, scoring.ENGLISH_NOT_EMPTY)
    return validation.get_rule_differences(
        classic_scores, scoring.score_table(non_empty_texts, *word_lists, fixed=True)
    )


def censor_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the banned words in each English tweet.

    Masking preserves each word's first and last character and the text length. `banned_count`
    counts whole-token matches.
    """
    censored_df = scoring.with_censored(
        english_texts(spark, data_dir), _banned_words(spark, data_dir)
    )
    return censored_df.select("id", "censored", "banned_count")


def impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each English tweet's effective word count and impact score (count times audience).

    Effective words are those left after removing URLs and stop words.
    """
    return scored_texts(spark, data_dir).select("id", "word_count", "impact_score")


def topic_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each topic word in each English tweet.

    Returns one row per tweet and `word`. Case is preserved; stop words match case-insensitively.
    """
    return scoring.word_counts(
        english_texts(spark, data_dir), _stop_words(spark, data_dir)
    )


def tweet_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each word in each English tweet against the whole corpus.

    `tfidf` is `word_count` times ln(English tweets / `tweet_count`), without smoothing.
    """
    return statistics.tfidf(texts_with_topic_words(spark, data_dir))


def range_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TF-IDF per topic word within each requested time range and author range.

    Returns one row per request and `word`. Bounds are inclusive; requests with null or reversed
    bounds return no rows.
    """
    requests = read_input_table(spark, data_dir, "range_requests")
    texts_with_counts = texts_with_topic_words(spark, data_dir).withColumn(
        "tally", tally(col("topic_words"))
    )
    return ranges.summed_tfidf(texts_with_counts, requests)


def range_top_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tweets by impact score in each requested range, with censored text.

    Ties are broken by descending ID. Tweets with a null score are excluded.
    """
    requests = read_input_table(spark, data_dir, "range_requests")
    banned_words = _banned_words(spark, data_dir)
    return ranges.censored_top_tweets(
        scored_texts(spark, data_dir), requests, banned_words
    )


def topic_requests_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range request's top ten words and the top ten tweets containing any of them.

    The JSON dump is scored and stored with author IDs. Requests are served from that table alone.
    """
    scores = jobs.write_scores(
        parse_lines(read_lines(spark, write_dump_files(spark, data_dir), "\n")),
        read_input_word_list(spark, data_dir, "stop_words"),
        _banned_words(spark, data_dir),
        new_scratch_path(spark, "scores"),
        with_authors=True,
    )
    return ranges.topic_answers(
        scores, read_input_table(spark, data_dir, "range_requests")
    )


def author_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors of English tweets by total impact score.

    `rank` is unique and consecutive; ties are broken by `user_id`.
    """
    return statistics.author_ranking(scored_texts(spark, data_dir))


def banned_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily occurrences and distinct authors for each banned word.

    Only whole-token matches count. Tweets without a timestamp are grouped under a null `day`.
    """
    banned_words = _banned_words(spark, data_dir)
    return statistics.daily_banned_words(english_texts(spark, data_dir), banned_words)


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and upper-quantile impact scores as thresholds for notable tweets.

    Each quantile is an observed score, with a rank error of at most 0.1% of that day's tweet
    count.
    """
    return statistics.daily_impact_quantiles(scored_texts(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent topic words as stop word candidates.

    Returns the lowercased words that account for at least 0.1% of all occurrences. The counts are
    exact.
    """
    return statistics.frequent_words(texts_with_topic_words(spark, data_dir))
