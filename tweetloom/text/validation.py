"""Validate stored impact scores against expected answers and compare scoring rule sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tweetloom.schemas import EXPECTED_ANSWER

STATUSES = ("match", "differs", "no_answer", "no_score")


@dataclass(frozen=True)
class ValidationSummary:
    """Tweet counts by validation status."""

    match: int
    differs: int
    no_answer: int
    no_score: int

    @property
    def passed(self) -> bool:
        """Whether every answer has a matching score. Tweets without an answer are ignored."""
        return self.differs == self.no_score == 0


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read expected answers from JSON Lines files as five string columns."""
    return spark.read.schema(EXPECTED_ANSWER).json(path)


def _select_expected_scores(answers: DataFrame) -> DataFrame:
    return answers.select(
        col("tweet_id").try_cast("bigint").alias("id"),
        col("impactScore").try_cast("double").alias("expected_score"),
    )


def compare_scores(scores: DataFrame, answers: DataFrame) -> DataFrame:
    """Full outer join actual and expected scores and add a `status`, using null-safe equality."""
    actual = scores.select("id", "impact_score", lit(True).alias("scored"))
    expected = _select_expected_scores(answers).withColumn("answered", lit(True))
    status = (
        when(isnull("answered"), "no_answer")
        .when(isnull("scored"), "no_score")
        .when(col("impact_score").eqNullSafe(col("expected_score")), "match")
        .otherwise("differs")
    )
    joined = actual.join(expected, "id", "full")
    return joined.select("id", "impact_score", "expected_score", status.alias("status"))


def get_rule_differences(classic: DataFrame, fixed: DataFrame) -> DataFrame:
    """Return tweets in `classic` that are dropped or have a different score or text in `fixed`."""

    def select_prefixed(scores: DataFrame, prefix: str) -> DataFrame:
        results = scores.select("id", "impact_score", "censored")
        return results.toDF("id", f"{prefix}_score", f"{prefix}_text")

    def differs(suffix: str) -> Column:
        return ~col(f"classic_{suffix}").eqNullSafe(col(f"fixed_{suffix}"))

    joined = select_prefixed(classic, "classic").join(
        select_prefixed(fixed, "fixed"), "id", "left"
    )
    return joined.filter(differs("score") | differs("text")).select(
        "id",
        isnull("fixed_text").alias("dropped"),
        "classic_score",
        "fixed_score",
        "classic_text",
        "fixed_text",
    )


def sample_score_comparisons(
    scores: DataFrame, answers: DataFrame, draws: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample expected answers with replacement and join each to its actual score.

    Each draw uses its own salt and selects the answer with the minimum hash. This takes a single
    pass, needs no sort, and does not depend on how the answers are split into files.
    """
    answer = struct("id", "expected_score")
    sample_exprs = [
        min_by(answer, xxhash64(lit(f"{seed}/{i}"), answer)) for i in range(draws)
    ]
    sampled = (
        _select_expected_scores(answers)
        .agg(array_compact(array(*sample_exprs)).alias("winners"))
        .select(posexplode("winners").alias("place", "answer"))
        .select((col("place") + 1).alias("draw_no"), "answer.*")
    )
    actual = scores.select("id", "impact_score").join(
        sampled.select("id"), "id", "semi"
    )
    return sampled.join(actual, "id", "left").select(
        "draw_no", "id", "impact_score", "expected_score"
    )
