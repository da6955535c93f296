"""Audience segmentation: k-means clustering of authors' L2-normalised hashtag vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, sqrt

from tweetloom.models.grouping import Grouping, GroupSum, SparseVectors, refine_groups
from tweetloom.operators.ordering import top_per_key, top_rows
from tweetloom.operators.skew import salted_join, stash_with_hot_keys
from tweetloom.sources.scratch import stash
from tweetloom.sources.tables import write_table

# Distance of an initial centroid from the origin along its tag's axis.
_INITIAL_CENTROID_NORM = 0.3


def tag_vectors(interests: DataFrame) -> SparseVectors:
    """Build an L2-normalised vector of tag counts for each author."""
    tag_counts_df, hot_keys = stash_with_hot_keys(interests, "interests", "user_id_str")
    squared_count = col("uses") ** 2
    squared_norms_df = tag_counts_df.groupBy("user_id_str").agg(
        F.sum(squared_count).alias("squares")
    )
    joined_df = salted_join(
        tag_counts_df, squared_norms_df, "user_id_str", spread=["tag"], hot=hot_keys
    )
    # Divide before the square root so authors with proportional counts get identical values.
    return SparseVectors(
        joined_df.select("user_id_str", "tag", sqrt(squared_count / col("squares")))
    )


def fit_clusters(
    vectors: SparseVectors, num_clusters: int = 12, tolerance: float = 1e-3
) -> Grouping:
    """Fit k-means and return linear weights that score the nearest centroid highest.

    Random authors make poor initial centroids because most authors share no tags with them.
    Instead, one centroid starts at the origin and the rest on the axes of the highest-weight tags.
    """
    tag_totals_df = vectors.entries.groupBy("item").agg(F.sum("value").alias("mass"))
    top_tags_df = top_rows(tag_totals_df, [desc("mass"), "item"], num_clusters - 1)
    weight_cols = (
        2 * _INITIAL_CENTROID_NORM * (col("rank") == i).cast("double")
        for i in range(num_clusters)
    )
    weights_df = top_tags_df.select("item", array(*weight_cols).alias("weights"))
    initial_model = Grouping(
        weights_df, [0.0] + [-(_INITIAL_CENTROID_NORM**2)] * (num_clusters - 1)
    )
    return refine_groups(initial_model, vectors, _centroid_coefficients, tolerance)


def _centroid_coefficients(cluster: GroupSum) -> tuple[Column, float]:
    cluster_size = max(cluster.members, 1)
    return 2 * cluster.of_item / cluster_size, -cluster.squares / cluster_size**2


def learn_audiences(
    interests: DataFrame,
    output_dir: str,
    num_clusters: int = 12,
    num_top_tags: int = 10,
) -> DataFrame:
    """Return (user_id_str, tag_count, cluster); save `model` and `leading_tags` in `output_dir`."""
    with tag_vectors(interests) as vectors:
        model = fit_clusters(vectors, num_clusters)
        model.save(f"{output_dir}/model")
        assignments_df = stash(
            model.assign(vectors).select("owner", "items", "group"), "clusters"
        )
        grouped_tags = vectors.joined(assignments_df, "owner").groupBy("group", "item")
        author_counts_df = grouped_tags.count().toDF("cluster", "tag", "author_count")
        top_tags_df = top_per_key(
            author_counts_df, ["cluster"], [desc("author_count"), "tag"], num_top_tags
        )
        write_table(top_tags_df, f"{output_dir}/leading_tags")
    return assignments_df.toDF("user_id_str", "tag_count", "cluster")
