"""Model queries over a directory of input tables. Models and reports go to scratch storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tweetloom.hashtags.usage import interests
from tweetloom.ingest.inputs import (
    load_clean_tweets,
    load_deduplicated_tweets,
    materialize_tweets,
)
from tweetloom.models.audiences import learn_audiences
from tweetloom.models.forecasts import forecast_returns, forecast_retweets
from tweetloom.models.recommendations import recommend_tags
from tweetloom.models.related_words import related_words
from tweetloom.models.topics import learn_topics
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.word_lists import read_input_word_list
from tweetloom.text.inputs import texts_with_topic_words
from tweetloom.text.scoring import ENGLISH

RETURN_CUT = datetime(2023, 1, 2, tzinfo=UTC)
RECOMMENDATION_CUT = datetime(2023, 1, 9, tzinfo=UTC)


def tweet_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each English tweet to one of twelve topics fitted on the topic words.

    Returns one row per tweet with a topic word. Saves the model and each topic's top words.
    """
    return learn_topics(
        texts_with_topic_words(spark, data_dir), new_scratch_path(spark, "topic-model")
    )


def user_interest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into twelve audiences by hashtag usage.

    Returns one row per author with a tag that is not on the popular list. Saves each audience's
    top tags.
    """
    excluded_tags = read_input_word_list(spark, data_dir, "popular_hashtags")
    user_tags = interests(load_clean_tweets(spark, data_dir), excluded_tags)
    return learn_audiences(user_tags, new_scratch_path(spark, "audiences"))


def hashtag_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDATION_CUT
) -> DataFrame:
    """Recommend ten new hashtags per author, based on tweets before the cutoff.

    Later tweets are only used to evaluate the recommendations against a popularity baseline.
    """
    tweets = materialize_tweets(
        spark, data_dir, "user_id_str", "hashtags", "created_at"
    )
    excluded_tags = read_input_word_list(spark, data_dir, "popular_hashtags")
    return recommend_tags(
        tweets, excluded_tags, cutoff, new_scratch_path(spark, "recommendation-hits")
    )


def pair_return_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETURN_CUT
) -> DataFrame:
    """Predict the probability that held-out user pairs interact again after the cutoff.

    `returned` is the true label. A pair is held out if its minimum tweet id before the cutoff is
    divisible by 5.
    """
    return forecast_returns(
        load_clean_tweets(spark, data_dir),
        cutoff,
        new_scratch_path(spark, "return-model"),
    )


def retweet_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict retweet counts for held-out English tweets from audience and content features.

    `actual` and `predicted` are ln(1 + retweets). Retweets are excluded, and ids divisible by 5 are
    held out.
    """
    english_tweets = load_deduplicated_tweets(spark, data_dir, ENGLISH)
    return forecast_retweets(english_tweets, new_scratch_path(spark, "retweet-model"))


def related_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most related words per topic word, for expanding phrase and topic searches.

    `pair_count` is the number of co-occurrences within four words, and `strength` measures how
    unlikely that count is by chance.
    """
    return related_words(texts_with_topic_words(spark, data_dir))
