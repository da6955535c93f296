"""Corpus-level statistics for English tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    log,
    percentile_approx,
    struct,
    timestamp_seconds,
)

from tweetloom.functions.arrays import tally
from tweetloom.functions.text import lower_each
from tweetloom.functions.times import utc_day
from tweetloom.operators.ordering import number_rows
from tweetloom.operators.skew import hot_keys, salted_join
from tweetloom.operators.word_list import WordList
from tweetloom.sources.scratch import stash, stash_with_metrics
from tweetloom.text.scoring import AUDIENCE_COLUMNS, with_banned_tokens

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of scores divided by this value.
_QUANTILE_ACCURACY = 2500


def _day() -> Column:
    return utc_day(timestamp_seconds("epochtime")).alias("day")


def tfidf(tokenized: DataFrame) -> DataFrame:
    """Compute TF-IDF per tweet and topic word: count * ln(total tweets / tweets with the word)."""
    term_counts, metrics = stash_with_metrics(
        tokenized.select("id", tally(col("topic_words")).alias("tally")), "tallies"
    )
    terms = term_counts.select("id", inline("tally").alias("word", "word_count"))
    vocabulary = stash(
        terms.groupBy("word").agg(count("*").alias("tweet_count")), "vocabulary"
    )
    hot_words = hot_keys(
        vocabulary, "word", count=F.sum("tweet_count"), at_most=metrics["rows"]
    )
    weight = col("word_count") * log(metrics["rows"] / col("tweet_count"))
    joined = salted_join(terms, vocabulary, "word", spread=["id"], hot=hot_words)
    return joined.select(*terms.columns, "tweet_count", weight.alias("tfidf"))


def frequent_words(tokenized: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return lowercased topic words with a relative frequency of at least 1 / `support_denominator`.

    Partial aggregation shuffles one count per word per task, so exact counting costs little more
    than an approximate sketch.
    """
    words = tokenized.select(explode(lower_each("topic_words")).alias("word"))
    vocabulary, metrics = stash_with_metrics(
        words.groupBy("word").agg(count("*").alias("count_estimate")),
        "vocabulary",
        total=F.sum("count_estimate"),
    )
    return vocabulary.filter(
        col("count_estimate") * support_denominator >= (metrics["total"] or 0)
    )


def author_ranking(scores: DataFrame) -> DataFrame:
    """Rank all authors by total impact, summing decimals so rounding errors cannot break ties."""
    total = coalesce(F.sum(col("impact_score").cast("decimal(38, 0)")), lit(0))
    authors = scores.groupBy("user_id").agg(
        count("*").alias("tweet_count"),
        total.cast("double").alias("total_impact"),
        F.max(struct("impact_score", "id"))["id"].alias("best_tweet_id"),
    )
    ranked = number_rows(authors, [desc("total_impact"), "user_id"], "rank")
    return ranked.select(
        "user_id", "tweet_count", "total_impact", "rank", "best_tweet_id"
    )


def daily_impact_quantiles(scores: DataFrame) -> DataFrame:
    """Compute the scored tweet count and approximate p50, p90 and p99 impact scores per day."""
    quantiles = percentile_approx(
        "impact_score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        scores.dropna(subset=["epochtime", *AUDIENCE_COLUMNS])
        .groupBy(_day())
        .agg(
            count("*").alias("tweet_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def daily_banned_words(tweets: DataFrame, banned_words: WordList) -> DataFrame:
    """Count occurrences, tweets and distinct authors per day and banned word."""
    exploded_counts = inline(tally(lower_each("banned_tokens"))).alias("word", "uses")
    return (
        with_banned_tokens(tweets, banned_words)
        .select(_day(), "user_id", exploded_counts)
        .groupBy("day", "word")
        .agg(
            F.sum("uses").alias("use_count"),
            count("*").alias("tweet_count"),
            count_distinct("user_id").alias("author_count"),
        )
    )
