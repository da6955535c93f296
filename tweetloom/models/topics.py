"""Tweet topic model: a mixture of unigrams with one topic per tweet.

This fits short texts better than a model with several topics per document. Training uses hard EM:
assign each tweet to its most likely topic, then recompute each topic's word counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, inline, lit, log, xxhash64

from tweetloom.functions.arrays import tally
from tweetloom.functions.text import lower_each
from tweetloom.models.grouping import Grouping, GroupSum, SparseVectors, refine_groups
from tweetloom.operators.ordering import top_per_key
from tweetloom.sources.scratch import stash
from tweetloom.sources.tables import write_table

# Pseudocount added to every word in every topic.
_SMOOTHING = 0.4


def word_vectors(tokenized: DataFrame) -> SparseVectors:
    """Build a term frequency vector from each tweet's lowercased topic words."""
    return SparseVectors(
        tokenized.select("id", inline(tally(lower_each("topic_words"))))
    )


def fit_topics(
    vectors: SparseVectors, num_topics: int = 12, tolerance: float = 1e-3, seed: int = 0
) -> Grouping:
    """Fit a model that scores each vector by its log-likelihood under each topic."""
    random_weights = (
        xxhash64("item", lit(seed), lit(topic)) / 2.0**63 for topic in range(num_topics)
    )
    weights = (
        vectors.entries.select("item")
        .distinct()
        .withColumn("weights", array(*random_weights))
    )
    return refine_groups(
        Grouping(weights, [0.0] * num_topics),
        vectors,
        _log_likelihood_coefficients,
        tolerance,
    )


def _log_likelihood_coefficients(topic: GroupSum) -> tuple[Column, float]:
    return (
        log((topic.of_item + _SMOOTHING) / (topic.total + _SMOOTHING * topic.items)),
        0.0,
    )


def learn_topics(
    tokenized: DataFrame, output: str, num_topics: int = 12, top_k: int = 10
) -> DataFrame:
    """Train a topic model and return (id, word_total, topic) for each tweet.

    Writes the `model` and each topic's top words (`leading_words`) under `output`.
    """
    with word_vectors(tokenized) as vectors:
        model = fit_topics(vectors, num_topics)
        model.save(f"{output}/model")
        assigned = stash(
            model.assign(vectors).select("owner", "total", "group"), "topics"
        )
        item_sums = (
            vectors.joined(assigned, "owner").groupBy("group", "item").sum("value")
        )
        word_counts = item_sums.toDF("topic", "word", "count")
        top_words = top_per_key(word_counts, ["topic"], [desc("count"), "word"], top_k)
        write_table(top_words, f"{output}/leading_words")
    return assigned.toDF("id", "word_total", "topic")
