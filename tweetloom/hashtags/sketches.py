"""Find authors with similar interests using MinHash, then verify them with exact counts.

For each of many random permutations of the tags, authors are bucketed by their first few tags, and
authors in the same bucket become candidate pairs. A collision takes as many shared tags as the
smallest similar tag sets have, so a tag that everyone uses generates no candidates by itself. All
permutations share one bucket space, so an author with few tags needs few entries and can still
collide with every potential match.

Authors also collide by chance on a few frequent tags, and these false positives grow quadratically
with the number of authors. Each entry therefore carries a fingerprint of its author's tags, which
the join uses to prune them before they are stored or shuffled. This never prunes a similar pair.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tweetloom.hashtags.similarity import (
    author_bitmaps,
    verify_candidates,
    meets_threshold,
    overlap_upper_bound,
)
from tweetloom.operators.skew import hot_key_rows, hot_keys, salted_join
from tweetloom.sources.scratch import stash_with_metrics

# Each author's tags are sketched in chunks of about this size.
_TAGS_PER_PART = 1000


def find_similar_authors_approx(
    interests: DataFrame,
    threshold: Fraction = Fraction(2, 5),
    min_interests: int = 5,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return (uid, cid, shared_count, jaccard) for nearly all pairs meeting the Jaccard `threshold`.

    Reported values are exact. For pairs right at the threshold, the false negative rate is about
    `miss_rate` with large tag sets, and a few times higher with about a dozen tags per author.
    """
    user_tags, metrics = stash_with_metrics(interests, "interests")
    width = min(math.ceil(2 * min_interests * threshold / (1 + threshold)), 3)
    num_permutations = math.ceil(-math.log(miss_rate) / threshold**width)
    sketches, metrics = stash_with_metrics(
        _sketches(user_tags, metrics["rows"], min_interests, width, num_permutations),
        "tag-sketches",
    )
    return verify_candidates(
        _candidates(sketches, metrics["rows"], threshold), user_tags, threshold
    )


def _sketches(
    user_tags: DataFrame,
    row_count: int,
    min_interests: int,
    width: int,
    num_permutations: int,
) -> DataFrame:
    """Return (user_id_str, size, sketch), hashing each author's first `width` tags per permutation.

    Each row includes the author's fingerprint: a bitmap, which is cheap to compare, and 16-bit tag
    hashes in `marks`, which are nearly exact. `marks` is null for authors with multiple chunks.
    """

    def take_bottom_k(hashed: Column) -> Column:
        return F.slice(sort_array(hashed), 1, width)

    def get_min_hashes(seed: Column) -> Column:
        hashed = transform(
            "tags", lambda tag: struct(xxhash64(tag, seed), tag.alias("tag"))
        )
        return take_bottom_k(hashed)

    def build_sketch(min_hashes: Column) -> Column:
        return xxhash64(sort_array(min_hashes["tag"]))

    size = col("size")
    eligible = author_bitmaps(user_tags).filter(size >= min_interests)
    author_cols = eligible.columns
    hot_users = hot_keys(user_tags, "user_id_str", at_most=row_count)
    chunk_id = pmod(xxhash64("tag"), ceil(size / _TAGS_PER_PART))
    hash16 = shiftright(F.hash("tag"), 16).cast("smallint")
    chunks = (
        salted_join(user_tags, eligible, "user_id_str", spread=["tag"], hot=hot_users)
        .groupBy(*author_cols, chunk_id)
        .agg(
            collect_list(xxhash64("tag")).alias("tags"),
            collect_set(hash16).alias("marks"),
        )
        .withColumn(
            "leaders",
            transform(sequence(lit(1), lit(num_permutations)), get_min_hashes),
        )
    )
    sketch = explode(array_distinct(transform("leaders", build_sketch)))
    single_chunk = chunks.filter(size <= _TAGS_PER_PART).select(
        *author_cols, "marks", sketch.alias("sketch")
    )
    multi_chunk = (
        chunks.filter(size > _TAGS_PER_PART)
        .select(*author_cols, posexplode("leaders").alias("order", "leading"))
        .groupBy(*author_cols, "order")
        .agg(
            build_sketch(take_bottom_k(flatten(collect_list("leading")))).alias(
                "sketch"
            )
        )
        .drop("order")
        .distinct()
    )
    return single_chunk.unionByName(multi_chunk, allowMissingColumns=True)


def _candidates(sketches: DataFrame, row_count: int, threshold: Fraction) -> DataFrame:
    """Return (narrow, broad, both_sizes) for pairs with a shared sketch and similar fingerprints."""

    def build_join_side(side: str) -> DataFrame:
        fingerprint_cols = sketches.drop("user_id_str", "sketch").columns
        columns = (col(name).alias(f"{side}_{name}") for name in fingerprint_cols)
        return sketches.select("sketch", col("user_id_str").alias(side), *columns)

    narrow = build_join_side("narrow")
    broad = build_join_side("broad")
    # The self-join cost is quadratic in the number of rows per sketch.
    skew_threshold = math.isqrt(100 * hot_key_rows(sketches.sparkSession))
    hot_sketches = hot_keys(sketches, "sketch", above=skew_threshold, at_most=row_count)
    joined = salted_join(
        broad, narrow, "sketch", spread=["broad"], hot=hot_sketches, fans_out=True
    )

    narrow_size = col("narrow_size")
    broad_size = col("broad_size")
    size_sum = narrow_size + broad_size
    is_ordered = (narrow_size < broad_size) | (
        (narrow_size == broad_size) & (col("narrow") < col("broad"))
    )
    bitmap_bound = least(narrow_size, overlap_upper_bound())
    unmatched_count = array_size(array_except("narrow_marks", "broad_marks"))
    hash_bound = narrow_size - coalesce(unmatched_count, lit(0))
    candidates = joined.filter(
        is_ordered
        & meets_threshold(bitmap_bound, size_sum, threshold)
        & meets_threshold(hash_bound, size_sum, threshold)
    )
    return candidates.select("narrow", "broad", size_sum.alias("both_sizes")).distinct()
