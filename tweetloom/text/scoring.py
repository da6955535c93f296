"""Per-tweet censoring, impact scoring and topic word extraction.

With typically sized word lists, these are all narrow transformations that need no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    map_from_entries,
    size,
    to_json,
    unix_seconds,
)

from tweetloom.functions import text
from tweetloom.functions.arrays import tally
from tweetloom.functions.times import parse_created_at
from tweetloom.ingest.cleaning import ValidationRules
from tweetloom.operators.word_list import WordList

ENGLISH = ValidationRules(languages=("en",), needs_hashtags=False)
ENGLISH_NOT_EMPTY = ValidationRules(
    languages=("en",), needs_hashtags=False, allows_empty=False
)

AUDIENCE_COLUMNS = ("fav_cnt", "fl_cnt", "rt_cnt")


def select_scoring_columns(raw_tweets: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns needed for scoring from raw tweets, followed by `extra_cols`."""
    return raw_tweets.select(
        "id",
        col("user.id").alias("user_id"),
        col("favorite_count").alias("fav_cnt"),
        col("user.followers_count").alias("fl_cnt"),
        col("retweet_count").alias("rt_cnt"),
        col("text").alias("tweet"),
        unix_seconds(parse_created_at("created_at")).alias("epochtime"),
        *extra_cols,
    )


def with_banned_tokens(tweets: DataFrame, banned_words: WordList) -> DataFrame:
    """Add `banned_tokens`, preserving token order, case and duplicates."""
    return banned_words.sift(
        tweets, "id", text.tokens(col("tweet")), "banned_tokens", listed=True
    )


def with_censored(
    tweets: DataFrame, banned_words: WordList, whole_tokens: bool = False
) -> DataFrame:
    """Add `censored` and `banned_count`.

    A banned token is masked wherever it occurs in its tweet, including inside longer words. Set
    `whole_tokens` to mask only whole-token matches.
    """
    mask_fn = text.mask_whole_tokens if whole_tokens else text.mask_everywhere
    matches = col("banned_tokens")
    new_cols = {
        "censored": mask_fn(col("tweet"), matches),
        "banned_count": size(matches),
    }
    return (
        with_banned_tokens(tweets, banned_words)
        .withColumns(new_cols)
        .drop("banned_tokens")
    )


def with_impact(
    tweets: DataFrame, stop_words: WordList, whole_urls: bool = False
) -> DataFrame:
    """Add `word_count` (excluding URLs and stop words) and `impact_score`.

    The score is `word_count` times the sum of `AUDIENCE_COLUMNS`, computed with decimal arithmetic
    to avoid overflow.
    """
    words = text.words(text.strip_urls(col("tweet"), whole_urls))
    tokenized = stop_words.sift(tweets, "id", words, "effective", listed=False)
    audience = sum(
        col(col_name).cast("decimal(20, 0)") for col_name in AUDIENCE_COLUMNS
    )
    return (
        tokenized.withColumn("word_count", size("effective"))
        .withColumn("impact_score", (col("word_count") * audience).cast("double"))
        .drop("effective")
    )


def with_topic_words(tweets: DataFrame, stop_words: WordList) -> DataFrame:
    """Add `topic_words`: all words except stop words, in order, including words within URLs."""
    return stop_words.sift(
        tweets, "id", text.words(col("tweet")), "topic_words", listed=False
    )


def word_counts(tweets: DataFrame, stop_words: WordList) -> DataFrame:
    """Return (id, word, word_count) for each tweet and topic word. Counts are case-sensitive."""
    exploded_counts = inline(tally(col("topic_words"))).alias("word", "word_count")
    return with_topic_words(tweets, stop_words).select("id", exploded_counts)


def score_table(
    tweets: DataFrame,
    stop_words: WordList,
    banned_words: WordList,
    fixed: bool = False,
    *extra_cols: str
) -> DataFrame:
    """Build the score table with `extra_cols`. `fixed` strips whole URLs and masks whole tokens."""
    scored = with_impact(with_censored(tweets, banned_words, fixed), stop_words, fixed)
    freqmap = to_json(map_from_entries(tally(col("topic_words")))).alias("freqmap")
    return with_topic_words(scored, stop_words).select(
        "id",
        *AUDIENCE_COLUMNS,
        "tweet",
        "epochtime",
        "censored",
        "impact_score",
        freqmap,
        *extra_cols,
    )
