"""Range queries for the top words and tweets within a time range and a user ID range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    from_json,
    inline_outer,
    lit,
    log,
    map_entries,
    struct,
)

from tweetloom.operators.ordering import top_per_key
from tweetloom.operators.ranges import range_join
from tweetloom.operators.skew import salted_join, stash_with_hot_keys
from tweetloom.operators.word_list import WordList
from tweetloom.sources.scratch import stash
from tweetloom.text.scoring import with_censored

# Appended once per tweet to count tweets in the same aggregation. Real words are never empty.
_ALL_TWEETS_SENTINEL = ""


def join_range_requests(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each tweet to every request whose time range and user ID range contain it."""
    bounds = {
        "epochtime": ("time_start", "time_end"),
        "user_id": ("uid_start", "uid_end"),
    }
    return range_join(tweets, requests, bounds, spread=["id"])


def with_stored_word_counts(scores: DataFrame) -> DataFrame:
    """Parse the stored `freqmap` into a `tally` column of word counts to avoid re-tokenizing."""
    entries = map_entries(from_json("freqmap", "map<string, int>"))
    return scores.withColumn(
        "tally", entries.cast("array<struct<item: string, occurrences: int>>")
    )


def summed_tfidf(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute TF-IDF per request and topic word.

    The score is term count * ln(tweets in range / tweets containing the word). `tweets` must have
    a `tally` column with each tweet's topic word counts.
    """
    sentinel = struct(
        lit(_ALL_TWEETS_SENTINEL).alias("item"), lit(1).alias("occurrences")
    )
    entries = array_append("tally", sentinel).alias("tally")
    counts, hot_requests = stash_with_hot_keys(
        join_range_requests(
            tweets.select("id", "user_id", "epochtime", entries), requests
        )
        .select("request_id", inline_outer("tally").alias("word", "occurrences"))
        .groupBy("request_id", "word")
        .agg(F.sum("occurrences").alias("term_count"), count("*").alias("tweet_count")),
        "range-words",
        "request_id",
    )
    is_total = col("word") == _ALL_TWEETS_SENTINEL
    totals = counts.filter(is_total).select(
        "request_id", col("tweet_count").alias("tweets")
    )
    words = salted_join(
        counts.filter(~is_total),
        totals,
        "request_id",
        spread=["word"],
        hot=hot_requests,
    )
    score = col("term_count") * log(col("tweets") / col("tweet_count"))
    return words.select(*counts.columns, score.alias("score"))


def top_tweets(
    scores: DataFrame, requests: DataFrame, text_col: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` tweets by `impact_score` for each request, including `text_col`."""
    output_cols = ["id", "impact_score", text_col]
    in_range = join_range_requests(
        scores.select("user_id", "epochtime", *output_cols), requests
    )
    ranked = top_per_key(
        in_range, ["request_id"], [desc("impact_score"), desc("id")], top_n
    )
    return ranked.dropna(subset="impact_score").select(
        "request_id", "rank", *output_cols
    )


def censored_top_tweets(
    scores: DataFrame, requests: DataFrame, banned_words: WordList
) -> DataFrame:
    """Select the `top_tweets` from uncensored input, then censor only those tweets."""
    ranked = stash(top_tweets(scores, requests, "tweet"), "leaders")
    censored = with_censored(ranked.select("id", "tweet").distinct(), banned_words)
    return ranked.join(censored, "id").select(
        "request_id", "rank", "id", "impact_score", "censored"
    )


def topic_answers(scores: DataFrame, requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each request's top words and the top tweets containing at least one of those words.

    `scores` is a stored score table with `user_id`. The result has the columns (request_id,
    section, rank, id, item, score), where the section is "word" or "tweet".
    """
    tweets = with_stored_word_counts(scores)
    word_scores = summed_tfidf(tweets, requests)
    order_by = [F.round("score", 6).desc(), "word"]
    top_words = stash(
        top_per_key(word_scores, ["request_id"], order_by, top_n), "leading-words"
    )
    words_by_request = top_words.groupBy("request_id").agg(
        collect_list("word").alias("words")
    )
    scored_tweets = tweets.dropna(subset="impact_score").select(
        "id", "user_id", "epochtime", "censored", "impact_score", "tally.item"
    )
    in_range = join_range_requests(
        scored_tweets, requests.join(words_by_request, "request_id")
    )
    on_topic = in_range.filter(arrays_overlap("item", "words"))
    ranked = top_per_key(
        on_topic, ["request_id"], [desc("impact_score"), desc("id")], top_n
    )
    sections = ranked.select(
        "request_id", lit("tweet"), "rank", "id", "censored", "impact_score"
    ).union(
        top_words.select("request_id", lit("word"), "rank", lit(None), "word", "score")
    )
    return sections.toDF("request_id", "section", "rank", "id", "item", "score")
