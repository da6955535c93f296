"""Model commands. Each writes its model, report and `result` to a new output directory."""

from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tweetloom.hashtags.usage import interests
from tweetloom.ingest.cleaning import deduplicate_tweets
from tweetloom.ingest.jobs import read_raw_tweets
from tweetloom.models import forecasts
from tweetloom.models.audiences import learn_audiences
from tweetloom.models.recommendations import recommend_tags
from tweetloom.models.topics import learn_topics
from tweetloom.sources.files import require_writable
from tweetloom.sources.tables import write_table
from tweetloom.sources.word_lists import read_word_list
from tweetloom.text.scoring import ENGLISH, select_scoring_columns, with_topic_words


def topics(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stop_words: str,
    source_format: Literal["json", "parquet"] = "json",
) -> None:
    """Train a topic model on the English tweets in the raw input."""
    require_writable(spark, False, output)
    texts = select_scoring_columns(_read_english_tweets(spark, source, source_format))
    tokenized = with_topic_words(texts, read_word_list(spark, stop_words, "stop_words"))
    write_table(learn_topics(tokenized, output), f"{output}/result")


def audiences(
    spark: SparkSession, tweets_table: str, output: str, *, popular: str
) -> None:
    """Cluster the authors in a tweets table by hashtag usage."""
    require_writable(spark, False, output)
    excluded_tags = read_word_list(spark, popular, "popular_hashtags")
    user_tags = interests(spark.read.parquet(tweets_table), excluded_tags)
    write_table(learn_audiences(user_tags, output), f"{output}/result")


def recommend(
    spark: SparkSession, tweets_table: str, output: str, *, popular: str, cut: str
) -> None:
    """Recommend hashtags based on tweets before a cutoff date, e.g. 2023-01-09."""
    require_writable(spark, False, output)
    excluded_tags = read_word_list(spark, popular, "popular_hashtags")
    tweets = spark.read.parquet(tweets_table)
    recommendations = recommend_tags(
        tweets, excluded_tags, _parse_timestamp(cut), f"{output}/report"
    )
    write_table(recommendations, f"{output}/result")


def forecast_returns(
    spark: SparkSession, tweets_table: str, output: str, *, cut: str
) -> None:
    """Predict which user pairs interact again after a cutoff date, e.g. 2023-01-02."""
    require_writable(spark, False, output)
    predictions = forecasts.forecast_returns(
        spark.read.parquet(tweets_table), _parse_timestamp(cut), output
    )
    write_table(predictions, f"{output}/result")


def forecast_retweets(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    source_format: Literal["json", "parquet"] = "json",
) -> None:
    """Predict retweet counts for the English tweets in the raw input."""
    require_writable(spark, False, output)
    predictions = forecasts.forecast_retweets(
        _read_english_tweets(spark, source, source_format), output
    )
    write_table(predictions, f"{output}/result")


def _read_english_tweets(
    spark: SparkSession, source: str, source_format: str
) -> DataFrame:
    return deduplicate_tweets(read_raw_tweets(spark, source, source_format), ENGLISH)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


COMMANDS = (topics, audiences, recommend, forecast_returns, forecast_retweets)
