"""Clustering of sparse vectors by linear score, shared by the topic model and k-means.

Vectors are stored as (owner, item, value) rows, and a model has one row per word or tag. Scoring
uses Spark joins and aggregations, so neither the vocabulary nor any vector must fit in one task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from tweetloom.operators.skew import hot_keys, salted_join
from tweetloom.session import shuffle_partitions
from tweetloom.sources.scratch import IterationCheckpoint, stash, stash_with_metrics
from tweetloom.sources.tables import write_table

# Scores are summed in fixed point so that they do not depend on row order.
_FIXED_POINT_SCALE = 2**30

# Maximum number of items whose weights are broadcast.
_FREQUENT_ITEMS = 100_000


@dataclass(frozen=True)
class _EntryPartitioning:
    """Vector entries split by join strategy.

    `resting` holds entries of `frequent` items, cached and partitioned by owner. `moving` holds
    any entries of rare items or hot owners, which need a shuffle.
    """

    frequent: DataFrame
    resting: DataFrame
    moving: DataFrame | None
    tasks: int


class SparseVectors:
    """Materialised (owner, item, value) `entries`, with their hot owner and item keys.

    Use as a context manager for repeated joins. Most entries are then cached, and each join
    shuffles only the entries of rare items and hot owners.
    """

    def __init__(self, entries: DataFrame):
        self.entries, metrics = stash_with_metrics(
            entries.toDF("owner", "item", "value"), "vectors"
        )
        self._hot = {
            key: hot_keys(self.entries, key, at_most=metrics["rows"])
            for key in ("owner", "item")
        }
        self._layout: _EntryPartitioning | None = None

    def __enter__(self) -> Self:
        frequent = broadcast(_frequent_items(self.entries))
        unskewed, skewed = self._hot["owner"].split(self.entries, ["owner"])
        rare = unskewed.join(frequent, "item", "anti")
        uncached, metrics = stash_with_metrics(
            rare.unionByName(skewed), "moving-entries"
        )
        num_partitions = shuffle_partitions(self.entries.sparkSession)
        by_owner = unskewed.join(frequent, "item", "semi").repartition(
            num_partitions, "owner"
        )
        cached = by_owner.sortWithinPartitions("owner").persist()
        # Spark only uses a cache's partitioning and sort order once it is materialised.
        cached.count()
        self._layout = _EntryPartitioning(
            frequent, cached, uncached if metrics["rows"] else None, num_partitions
        )
        return self

    def __exit__(self, *_) -> None:
        self._layout.resting.unpersist()
        self._layout = None

    def joined(self, lookup: DataFrame, key: str) -> DataFrame:
        """Left join the entries to `lookup` on `key`, which is "owner" or "item"."""

        def shuffle_join(entries: DataFrame) -> DataFrame:
            salt_columns = list(self._hot)
            hot = self._hot[key]
            return salted_join(
                entries, lookup, key, "left", spread=salt_columns, hot=hot
            )

        layout = self._layout
        if layout is None:
            return shuffle_join(self.entries)
        by_item = key == "item"
        right_side = (
            broadcast(lookup.join(layout.frequent, key, "semi")) if by_item else lookup
        )
        from_cache = layout.resting.join(right_side, key, "left")
        if layout.moving is None:
            return from_cache
        shuffled = shuffle_join(layout.moving)
        # Co-partition with the cached entries so that aggregating by owner needs no shuffle.
        return from_cache.unionByName(
            shuffled.repartition(layout.tasks, "owner") if by_item else shuffled
        )


def _frequent_items(entries: DataFrame) -> DataFrame:
    """Return the most frequent items, up to `_FREQUENT_ITEMS`."""
    item_counts = stash(
        entries.groupBy("item").agg(count("*").alias("uses")), "item-uses"
    )
    # Safe to collect: there are fewer than sqrt(2 * entries) distinct counts.
    histogram = sorted(item_counts.groupBy("uses").count().collect(), reverse=True)
    cumulative = accumulate(num_items for _, num_items in histogram)
    threshold = next(
        (row.uses for row, n in zip(histogram, cumulative) if n > _FREQUENT_ITEMS), 0
    )
    return item_counts.filter(col("uses") > threshold).select("item")


@dataclass(frozen=True)
class Grouping:
    """A linear clustering model that assigns each vector to its highest-scoring group.

    A group's score is its intercept in `constants` plus the weighted sum of the vector's values.
    `weights` is an (item, weights) table with one weight per group. Missing items have weight 0.
    """

    weights: DataFrame
    constants: list[float]

    def assign(self, vectors: SparseVectors) -> DataFrame:
        """Assign each vector to a group, returning (owner, items, total, group, score).

        `items` and `total` are the count and sum of the vector's values.
        """

        def score(group: int, intercept: float) -> Column:
            term = coalesce(col("value") * col("weights")[group], lit(0))
            return (
                F.sum((term * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE
                + intercept
            )

        by_owner = vectors.joined(self.weights, "item").groupBy("owner")
        scored = by_owner.agg(
            count("*").alias("items"),
            F.sum("value").alias("total"),
            array(*(score(*group) for group in enumerate(self.constants))).alias(
                "scores"
            ),
        )
        max_score = array_max("scores")
        group = (array_position("scores", max_score) - 1).cast("int")
        return scored.withColumns({"group": group, "score": max_score}).drop("scores")

    def save(self, path: str) -> None:
        """Save the model as an (item, weights) table, with the intercepts under a null item."""
        intercepts = self.weights.sparkSession.range(1).select(
            lit(None), lit(self.constants)
        )
        write_table(self.weights.union(intercepts), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Grouping":
        """Load a model written by `save`."""
        table = spark.read.parquet(path)
        return cls(table.dropna(), table.filter(isnull("item")).first().weights)


@dataclass(frozen=True)
class GroupSum:
    """Sufficient statistics for one group of vectors.

    `of_item` is the per-item sum, `items` the vocabulary size and `members` the group size.
    """

    of_item: Column
    items: int
    members: int
    total: float
    squares: float


def refine_groups(
    model: Grouping,
    vectors: SparseVectors,
    fit: Callable[[GroupSum], tuple[Column, float]],
    tolerance: float,
) -> Grouping:
    """Alternate between assigning vectors and calling `fit` for each group's weights and intercept.

    Converges when the relative improvement in the total score is at most `tolerance`.
    """
    groups = range(len(model.constants))
    assignment_checkpoint = IterationCheckpoint("groups")
    sum_checkpoint = IterationCheckpoint("group-sums")
    scores = []
    group_sizes = {
        f"members_{group}": count_if(col("group") == group) for group in groups
    }
    while True:
        assigned, metrics = assignment_checkpoint.save(
            model.assign(vectors), score=F.sum("score"), **group_sizes
        )
        scores.append(metrics["score"])
        # The initial model was not fitted, so its score is not comparable with the next one.
        converged = len(scores) > 2 and scores[-1] - scores[-2] <= tolerance * abs(
            scores[-1]
        )
        if converged or not metrics["rows"]:
            return model

        by_item = vectors.joined(assigned.select("owner", "group"), "owner").groupBy(
            "item"
        )
        item_sums, sum_metrics = sum_checkpoint.save(
            by_item.agg(
                *(expr(f"sum(if(group = {i}, value, 0D)) AS sum_{i}") for i in groups)
            ),
            **{f"total_{i}": F.sum(f"sum_{i}") for i in groups},
            **{f"squares_{i}": F.sum(col(f"sum_{i}") ** 2) for i in groups},
        )
        weights, intercepts = zip(
            *(fit(_group_sum(i, metrics | sum_metrics)) for i in groups)
        )
        model = Grouping(
            item_sums.select("item", array(*weights).alias("weights")), list(intercepts)
        )


def _group_sum(group: int, metrics: dict) -> GroupSum:
    group_metrics = (
        metrics[f"{name}_{group}"] for name in ("members", "total", "squares")
    )
    return GroupSum(col(f"sum_{group}"), metrics["rows"], *group_metrics)
