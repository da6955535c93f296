"""Word associations based on co-occurrence within a context window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    log,
    posexplode,
    struct,
)

from tweetloom.functions.arrays import with_pushdown_barrier
from tweetloom.functions.text import lower_each
from tweetloom.operators.ordering import top_per_key
from tweetloom.operators.skew import hot_keys, join_both_ends
from tweetloom.sources.scratch import stash_with_metrics

_WORD_PAIR_COLUMNS = ("word", "related")


def related_words(
    tokenized: DataFrame, window_size: int = 4, top_k: int = 10
) -> DataFrame:
    """Return (word, rank, related, pair_count, strength) for the lowercased topic words.

    Two distinct words co-occur when they are at most `window_size` positions apart in a tweet, so
    the cost is linear rather than quadratic in text length. `strength` is the Poisson
    log-likelihood ratio of observed to expected co-occurrences, which favours neither rare nor
    very common words. All co-occurrences are counted, with no minimum word frequency.
    """
    texts = tokenized.select(
        with_pushdown_barrier(lower_each("topic_words")).alias("words")
    )
    tokens = texts.select("words", posexplode("words").alias("place", "word"))
    context_word = explode(F.slice("words", col("place") + 2, window_size)).alias(
        "related"
    )
    pair_counts, metrics = stash_with_metrics(
        tokens.select("word", context_word)
        .filter(col("word") != col("related"))
        .groupBy(
            least(*_WORD_PAIR_COLUMNS).alias("word"),
            greatest(*_WORD_PAIR_COLUMNS).alias("related"),
        )
        .agg(count("*").alias("pair_count")),
        "word-pairs",
        total=F.sum("pair_count"),
    )

    pair_words = pair_counts.select(
        explode(array(*_WORD_PAIR_COLUMNS)).alias("word"), "pair_count"
    )
    marginals = pair_words.groupBy("word").agg(
        F.sum("pair_count").cast("double").alias("met")
    )
    hot_words = hot_keys(pair_words, "word", at_most=metrics["rows"])
    observed = col("pair_count")
    expected = col("word_met") * col("related_met") / (2 * (metrics["total"] or 1))
    reversed_pair = struct(col("related").alias("word"), col("word").alias("related"))
    associations = (
        join_both_ends(pair_counts, marginals, hot_words, ends=_WORD_PAIR_COLUMNS)
        .filter(observed > expected)
        .select(
            inline(array(struct(*_WORD_PAIR_COLUMNS), reversed_pair)),
            observed,
            F.round(observed * log(observed / expected) - observed + expected, 6).alias(
                "strength"
            ),
        )
    )
    top_related = top_per_key(
        associations, ["word"], [desc("strength"), "related"], top_k
    )
    return top_related.select("word", "rank", "related", "pair_count", "strength")
