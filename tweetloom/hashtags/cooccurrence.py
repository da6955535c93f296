"""Hashtag co-occurrence within tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    posexplode,
    size,
    sort_array,
    when,
)

from tweetloom.functions.tags import distinct_tags
from tweetloom.operators.skew import (
    hot_keys,
    join_both_ends,
    salted_join,
    stash_with_hot_keys,
)
from tweetloom.sources.scratch import stash, stash_with_metrics

TAG_PAIR_KEY = ("tag_a", "tag_b")

# Tweets with up to this many tags are exploded into pairs within their partition, without a join.
TAG_STUFFING_THRESHOLD = 32

_MAX_TAGS_PAIRED_IN_ONE_TASK = 1000


def tag_pairs(
    tweets: DataFrame, max_regular_tags: int = TAG_STUFFING_THRESHOLD
) -> DataFrame:
    """Return the tag pairs that co-occur in at least two tweets, with their `lift`."""
    tag_sets, tweet_metrics = stash_with_metrics(
        tweets.select("id", sort_array(distinct_tags("hashtags")).alias("tags")),
        "tag-sets",
        tagged=count_if(size("tags") > 0),
        stuffed=count_if(size("tags") > max_regular_tags),
    )
    pairs = _count_tag_pairs(tag_sets.filter(size("tags").between(2, max_regular_tags)))
    if tweet_metrics["stuffed"]:
        pairs = _add_stuffed_tweet_counts(
            stash(pairs, "tag-pairs"), tag_sets.filter(size("tags") > max_regular_tags)
        )
    repeated, pair_metrics = stash_with_metrics(
        pairs.filter(col("pair_count") > 1), "tag-pairs"
    )

    tag_counts = tag_sets.select(explode("tags").alias("tag")).groupBy("tag").count()
    count_product = col("count_a").cast("double") * col("count_b")
    return (
        _with_tag_stats(repeated, tag_counts, pair_metrics["rows"])
        .select(
            *TAG_PAIR_KEY,
            "pair_count",
            col("tag_a_count").alias("count_a"),
            col("tag_b_count").alias("count_b"),
        )
        .withColumn(
            "lift", col("pair_count") * float(tweet_metrics["tagged"]) / count_product
        )
    )


def _with_tag_stats(
    pairs: DataFrame, stats: DataFrame, pair_count: int | None = None
) -> DataFrame:
    tags = pairs.select(explode(array(*TAG_PAIR_KEY)).alias("tag"))
    return join_both_ends(
        pairs, stats, hot_keys(tags, "tag", at_most=pair_count), ends=TAG_PAIR_KEY
    )


def _count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    exploded = tag_sets.select("tags", posexplode("tags").alias("place", "tag_a"))
    following_tags = F.slice("tags", col("place") + 2, size("tags"))
    pairs = exploded.select("tag_a", explode(following_tags).alias("tag_b"))
    return pairs.groupBy(*TAG_PAIR_KEY).agg(count("*").alias("pair_count"))


def _add_stuffed_tweet_counts(
    regular_pairs: DataFrame, stuffed: DataFrame
) -> DataFrame:
    """Add the pair counts from hashtag-stuffed tweets without enumerating all their pairs.

    A pair must occur in at least two tweets. A tag found in only one stuffed tweet therefore matters
    only in pairs that also occur in a regular tweet, and those are looked up. Only the tags that
    recur across stuffed tweets need a self-join. Identical tag sets are processed once.
    """
    tag_sets = stuffed.groupBy("tags").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    uses, hot_tags = stash_with_hot_keys(
        tag_sets.select("id", "copies", explode("tags").alias("tag")), "stuffed", "tag"
    )
    tags = uses.groupBy("tag").agg(
        when(F.sum("copies") == 1, F.min("id")).alias("only_in")
    )

    other_tag = when(isnull("tag_a_only_in"), col("tag_a")).otherwise(col("tag_b"))
    tweet_id = coalesce("tag_a_only_in", "tag_b_only_in")
    probes = _with_tag_stats(regular_pairs, tags).withColumns(
        {"id": tweet_id, "tag": other_tag}
    )
    matched = probes.join(uses, ["id", "tag"])

    recurring = tags.filter(isnull("only_in"))
    shared = stash(
        salted_join(uses, recurring, "tag", "semi", spread=["id"], hot=hot_tags),
        "shared",
    )
    paired = salted_join(
        shared.withColumnRenamed("tag", "tag_a"),
        shared.select("id", col("tag").alias("tag_b")),
        "id",
        spread=["tag_a"],
        hot=hot_keys(shared, "id", above=_MAX_TAGS_PAIRED_IN_ONE_TASK),
        fans_out=True,
    ).filter(col("tag_a") < col("tag_b"))

    stuffed_pairs = matched.select(*TAG_PAIR_KEY, "copies").union(
        paired.select(*TAG_PAIR_KEY, "copies")
    )
    return (
        regular_pairs.union(stuffed_pairs)
        .groupBy(*TAG_PAIR_KEY)
        .agg(F.sum("pair_count").alias("pair_count"))
    )
