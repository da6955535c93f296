"""Hashtag recommendations based on the themes of each author's existing tags.

Themes are communities in the bipartite author-tag graph. They are found by label propagation for
bipartite modularity (Barber and Clark, "Detecting network communities by propagating labels under
constraints", 2009): authors and tags are alternately assigned to the theme they have the most edges
to, in excess of the number expected for its size. All edges are used, and an author's tags are
never expanded into pairs.
"""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tweetloom.hashtags.usage import interests
from tweetloom.operators.ordering import number_rows, number_within, top_per_key
from tweetloom.operators.skew import hot_keys, salted_join, stash_with_hot_keys
from tweetloom.operators.word_list import WordList
from tweetloom.sources.scratch import IterationCheckpoint, stash, stash_with_metrics
from tweetloom.sources.tables import write_table

log = logging.getLogger(__name__)

USER_TAG_KEY = ["user_id_str", "tag"]

# Weight of the penalty on theme size. At 1, the most common tags absorb related tags.
_RESOLUTION = 4

# Label propagation stops when an iteration improves modularity by less than this.
_TOLERANCE = 2e-3


class TagModel:
    """A hashtag recommender built from the distinct (user_id_str, tag) rows of a training set."""

    def __init__(self, user_tags: DataFrame):
        self.uses, metrics = stash_with_metrics(user_tags.select(*USER_TAG_KEY), "uses")
        self._hot = {
            key: hot_keys(self.uses, key, at_most=metrics["rows"])
            for key in USER_TAG_KEY
        }
        self._rows = metrics["rows"]
        self._breadth = self.uses.groupBy("user_id_str").agg(count("*").alias("tags"))
        author_counts = self.uses.groupBy("tag").agg(count("*").alias("authors"))
        self._popularity = number_rows(author_counts, [desc("authors"), "tag"], "place")

    def popular_offers(self, top_k: int) -> DataFrame:
        """Recommend each author's `top_k` unused tags, ranked by number of authors."""
        ranks = sequence(lit(1), col("tags") + top_k)
        user_ranks = self._breadth.select("user_id_str", explode(ranks).alias("place"))
        hot_ranks = hot_keys(user_ranks, "place", at_most=self._rows)
        candidates = salted_join(
            user_ranks, self._popularity, "place", spread=["user_id_str"], hot=hot_ranks
        )
        return self._best_unused(
            candidates.select(*USER_TAG_KEY, (-col("place")).alias("score")), top_k
        )

    def theme_offers(self, fallback: DataFrame, top_k: int) -> DataFrame:
        """Recommend the `top_k` unused tags in each author's themes, padded from `fallback`.

        A tag's score is its share of the theme times the author's number of tags in that theme.
        """
        tag_themes, hot_themes = stash_with_hot_keys(self._themes(), "themes", "theme")
        volumes = tag_themes.groupBy("theme").agg(F.sum("links").alias("volume"))
        ranked = number_within(
            tag_themes, ["theme"], [desc("links"), "tag"], "place", hot_themes
        )
        shares = salted_join(ranked, volumes, "theme", spread=["tag"], hot=hot_themes)

        # The best unused tags rank within `top_k` plus the author's number of tags in the theme.
        user_themes = salted_join(
            self.uses, tag_themes, "tag", spread=USER_TAG_KEY, hot=self._hot["tag"]
        )
        rank = explode(sequence(lit(1), col("count") + top_k))
        user_ranks = (
            user_themes.groupBy("user_id_str", "theme")
            .count()
            .withColumn("place", rank)
        )
        candidates = salted_join(
            user_ranks, shares, ["theme", "place"], spread=["user_id_str"]
        )
        score = col("count") * col("links") / col("volume")
        padding = fallback.select(*USER_TAG_KEY, -col("rank"))
        return self._best_unused(
            candidates.select(*USER_TAG_KEY, score.alias("score")).union(padding), top_k
        )

    def _themes(self) -> DataFrame:
        """Propagate labels and return (tag, theme, links), where `links` is the author count."""
        ranked = salted_join(
            self.uses,
            self._popularity,
            "tag",
            spread=USER_TAG_KEY,
            hot=self._hot["tag"],
        )
        checkpoint = IterationCheckpoint("themes")
        modularity = -math.inf
        initial_aggs = F.min("place").alias("theme"), count("*").alias("links")
        authors, _ = checkpoint.save(ranked.groupBy("user_id_str").agg(*initial_aggs))
        while True:
            tags, metrics = checkpoint.save(
                self._join_themes("tag", authors), gain=F.sum("gain")
            )
            prev_modularity = modularity
            modularity = (metrics["gain"] or 0) / max(self._rows, 1)
            if modularity - prev_modularity < _TOLERANCE:
                return tags.drop("gain")
            authors, _ = checkpoint.save(self._join_themes("user_id_str", tags))

    def _join_themes(self, key: str, neighbours: DataFrame) -> DataFrame:
        """Assign each author or tag its best theme, given the themes of its `neighbours`.

        Returns the `key` column with `links`, `gain` and `theme`.
        """
        other_key = neighbours.columns[0]
        volumes = neighbours.groupBy("theme").agg(F.sum("links").alias("volume"))
        hot_themes = hot_keys(neighbours, "theme", at_most=self._rows)
        themes = neighbours.select(other_key, "theme")
        with_volume = salted_join(
            themes, volumes, "theme", spread=[other_key], hot=hot_themes
        )
        edges = salted_join(
            self.uses,
            with_volume,
            other_key,
            spread=USER_TAG_KEY,
            hot=self._hot[other_key],
        )
        candidates = edges.groupBy(key, "theme", "volume").count()
        degrees = self.uses.groupBy(key).agg(count("*").alias("links"))
        with_degree = salted_join(
            candidates, degrees, key, spread=["theme"], hot=self._hot[key]
        )
        expected = col("links") * (col("volume") / max(self._rows, 1))
        best = F.max(
            struct((col("count") - _RESOLUTION * expected).alias("gain"), "theme")
        )
        assignments = with_degree.groupBy(key, "links").agg(best.alias("best"))
        return assignments.select(key, "links", "best.*")

    def _best_unused(self, candidates: DataFrame, top_k: int) -> DataFrame:
        """Return each author's `top_k` unused tags, ranked by each tag's highest score.

        Used tags are unioned in with a null score, which marks them for exclusion.
        """
        max_scores = (
            candidates.unionByName(self.uses, allowMissingColumns=True)
            .groupBy(*USER_TAG_KEY)
            .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("used"))
        )
        unused = max_scores.filter(~col("used")).drop("used")
        return top_per_key(unused, ["user_id_str"], [desc("score"), "tag"], top_k)


def recommend_tags(
    tweets: DataFrame,
    excluded_tags: WordList,
    cutoff: datetime,
    report_path: str,
    top_k: int = 10,
) -> DataFrame:
    """Return (user_id_str, rank, tag) recommendations trained on tweets before `cutoff`.

    Writes two metrics to `report_path`: `hits`, the number of authors who used a recommended tag
    at or after `cutoff`, and `baseline_hits`, the same count for the popularity baseline.
    """
    is_past = col("created_at") < lit(cutoff)
    model = TagModel(interests(tweets.filter(is_past), excluded_tags))
    baseline = stash(model.popular_offers(top_k), "popular-offers")
    recommendations = stash(model.theme_offers(baseline, top_k), "offers")

    combined = recommendations.withColumn("ours", lit(True)).union(
        baseline.withColumn("ours", lit(False))
    )
    adopted = combined.join(
        interests(tweets.filter(~is_past), excluded_tags), USER_TAG_KEY, "semi"
    )
    author = col("user_id_str")
    from_model = col("ours")
    hits = adopted.agg(
        count_distinct(when(from_model, author)).alias("hits"),
        count_distinct(when(~from_model, author)).alias("baseline_hits"),
    )
    log.info("recommendations: %s", write_table(hits, report_path).first().asDict())
    return recommendations.select("user_id_str", "rank", "tag")
