"""Find authors with similar interests using an exact set-similarity self-join.

Each author's tags are sorted by global frequency, rarest first. Two similar authors must share a tag
early enough in that order that both have enough tags left to meet the threshold (prefix and
positional filtering: Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Authors are therefore joined only on their rare tags, and a tag that everyone uses generates no
candidates. Bitmaps of the tag sets then prune most candidate pairs inside the join (Sandes et al.,
"Bitmap Filter", 2017), and the rest are verified with exact counts.

At low thresholds the prefixes are long, and the number of candidates is quadratic in the authors
per tag. Use `sketches` for low thresholds on large datasets.
"""

from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from tweetloom.hashtags.usage import common_tags
from tweetloom.operators.ordering import number_within
from tweetloom.operators.skew import hot_key_rows, hot_keys, salted_join
from tweetloom.sources.scratch import stash, stash_with_metrics

_BITMAP_WORDS = ("bits_0", "bits_1")


def find_similar_authors(
    interests: DataFrame, threshold: Fraction = Fraction(2, 5), min_interests: int = 5
) -> DataFrame:
    """Return (uid, cid, shared_count, jaccard) for all pairs that meet the Jaccard `threshold`."""
    user_tags, metrics = stash_with_metrics(interests, "interests")
    ranked = stash(
        _rank_tags_by_frequency(user_tags, min_interests, metrics["rows"]),
        "ranked-tags",
    )
    return verify_candidates(_candidates(ranked, threshold), user_tags, threshold)


def verify_candidates(
    candidates: DataFrame, user_tags: DataFrame, threshold: Fraction
) -> DataFrame:
    """Score `candidates` (narrow, broad, both_sizes) exactly and keep those meeting `threshold`."""
    candidates, metrics = stash_with_metrics(candidates, "candidates")
    users = candidates.select(explode(array("narrow", "broad")).alias("user"))
    overlaps = (
        common_tags(
            candidates, user_tags, hot_keys(users, "user", at_most=metrics["rows"])
        )
        .groupBy("narrow", "broad", "both_sizes")
        .agg(count("*").alias("shared_count"))
    )
    overlap = col("shared_count")
    size_sum = col("both_sizes")
    return overlaps.filter(meets_threshold(overlap, size_sum, threshold)).select(
        least("narrow", "broad").alias("uid"),
        greatest("narrow", "broad").alias("cid"),
        overlap,
        (overlap / (size_sum - overlap)).alias("jaccard"),
    )


def meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether the overlap meets the Jaccard threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def author_bitmaps(user_tags: DataFrame) -> DataFrame:
    """Return each author's tag count as `size`, and an XOR bitmap where each tag flips one bit."""
    bit = pmod(F.hash("tag"), lit(64 * len(_BITMAP_WORDS)))
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    bitmap = [
        bit_xor(when(floor(bit / 64) == word_index, bitmask).otherwise(0)).alias(name)
        for word_index, name in enumerate(_BITMAP_WORDS)
    ]
    return user_tags.groupBy("user_id_str").agg(count("*").alias("size"), *bitmap)


def overlap_upper_bound() -> Column:
    """Bound two authors' tag overlap, given `author_bitmaps` columns named narrow_* and broad_*."""
    hamming_distance = sum(
        bit_count(col(f"narrow_{word}").bitwiseXOR(col(f"broad_{word}")))
        for word in _BITMAP_WORDS
    )
    return floor((col("narrow_size") + col("broad_size") - hamming_distance) / 2)


def _rank_tags_by_frequency(
    user_tags: DataFrame, min_interests: int, row_count: int
) -> DataFrame:
    """Rank each author's tags by global frequency, keeping those used by multiple authors.

    Rows include the author's `size` and bitmap. `rest` is the 1-based rank, most frequent first.
    """
    eligible = author_bitmaps(user_tags).filter(col("size") >= min_interests)
    frequencies = user_tags.groupBy("tag").agg(count("*").alias("authors"))

    hot_tags = hot_keys(user_tags, "tag", at_most=row_count)
    hot_users = hot_keys(user_tags, "user_id_str", at_most=row_count)
    with_counts = salted_join(
        user_tags, frequencies, "tag", spread=["user_id_str"], hot=hot_tags
    )
    enriched = salted_join(
        with_counts, eligible, "user_id_str", spread=["tag"], hot=hot_users
    )
    ranked = number_within(
        enriched, ["user_id_str"], [desc("authors"), "tag"], "rest", hot_users
    )
    return ranked.filter(col("authors") > 1).drop("authors", "uses")


def _candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (narrow, broad, both_sizes) for the pairs that pass every filter."""

    def build_join_side(side: str, in_prefix: Column) -> DataFrame:
        columns = (
            col(name).alias(f"{side}_{name}")
            for name in ("size", "rest", *_BITMAP_WORDS)
        )
        return ranked.filter(in_prefix).select(
            "tag", col("user_id_str").alias(side), *columns
        )

    remaining, size = col("rest"), col("size")
    narrow = build_join_side("narrow", meets_threshold(remaining, 2 * size, threshold))
    broad = build_join_side(
        "broad", meets_threshold(remaining, size + remaining, threshold)
    )
    # The self-join cost is quadratic in the number of rows per tag.
    hot_tags = hot_keys(
        broad, "tag", above=isqrt(100 * hot_key_rows(ranked.sparkSession))
    )
    joined = salted_join(
        broad, narrow, "tag", spread=["broad"], hot=hot_tags, fans_out=True
    )

    narrow_size = col("narrow_size")
    broad_size = col("broad_size")
    size_sum = narrow_size + broad_size
    is_ordered = (narrow_size < broad_size) | (
        (narrow_size == broad_size) & (col("narrow") < col("broad"))
    )
    max_overlap = least("narrow_rest", "broad_rest", overlap_upper_bound())
    candidates = joined.filter(
        is_ordered & meets_threshold(max_overlap, size_sum, threshold)
    )
    return candidates.select("narrow", "broad", size_sum.alias("both_sizes")).distinct()
