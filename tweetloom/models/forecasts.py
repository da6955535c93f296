"""Spark ML models that predict repeat interactions between users and tweet retweet counts.

Each holds out a fifth of its examples as a test set, saves its `model` and writes test metrics
to `report`.
"""

import logging
import math
from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count_if,
    greatest,
    least,
    length,
    lit,
    log1p,
    sin,
    sqrt,
    try_divide,
    unix_seconds,
    when,
)

from tweetloom.friends.pairs import PAIR_KEY, extract_interactions
from tweetloom.functions.times import DAY, parse_created_at
from tweetloom.sources.scratch import stash_with_metrics
from tweetloom.sources.tables import write_table

log = logging.getLogger(__name__)

_HOLD_OUT_EVERY = 5

# Knots of the piecewise linear response to log follower count.
_FOLLOWER_KNOTS = (3, 6, 9, 12)


def _assemble_features(*inputs: Column) -> Column:
    imputed = (coalesce(value.cast("double"), lit(0.0)) for value in inputs)
    return array_to_vector(array(*imputed)).alias("features")


def _train(estimator: Estimator, examples: DataFrame, output: str) -> Model:
    """Fit on the training split, save the model and return a reloaded copy.

    A freshly fitted model has a training summary that references the session, which Spark cannot
    serialise for tasks once the session has observed metrics.
    """
    model = estimator.fit(examples.filter(~col("held_out")))
    model.save(f"{output}/model")
    return type(model).load(f"{output}/model")


def _write_report(spark: SparkSession, output: str, **metrics: float | None) -> None:
    log.info("%s: %s", output, metrics)
    columns = (lit(value).cast("double").alias(name) for name, value in metrics.items())
    write_table(spark.range(0, 1, numPartitions=1).select(*columns), f"{output}/report")


def pair_cases(tweets: DataFrame, cutoff: datetime) -> DataFrame:
    """Build historical features and labels for user pairs that interacted before `cutoff`."""
    days_ago = (lit(cutoff.timestamp()) - unix_seconds("created_at")) / DAY
    is_past = days_ago > 0
    past_count = count_if(is_past)
    sent_by_uid = count_if(is_past & (col("user_id_str") == col("uid")))
    days_since_last = F.min(when(is_past, days_ago))
    days_since_first = F.max(days_ago)
    return (
        extract_interactions(tweets.dropna(subset="created_at"))
        .filter(col("uid") != col("cid"))
        .groupBy(*PAIR_KEY)
        .agg(
            past_count.alias("past_count"),
            bool_or(~is_past).alias("returned"),
            (F.min(when(is_past, col("id"))) % _HOLD_OUT_EVERY == 0).alias("held_out"),
            _assemble_features(
                F.log(past_count),
                log1p(least(sent_by_uid, past_count - sent_by_uid)),
                try_divide(count_if(is_past & (col("kind") == "reply")), past_count),
                log1p(days_since_last),
                log1p(days_since_first - days_since_last),
            ),
        )
        .filter(col("past_count") > 0)
    )


def forecast_returns(tweets: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Predict the `probability` that each held-out pair interacts again at or after `cutoff`."""
    examples, counts = stash_with_metrics(
        pair_cases(tweets, cutoff).withColumn("label", col("returned").cast("double")),
        "pair-cases",
        training=count_if(~col("held_out")),
        returning=count_if(col("held_out") & col("returned")),
        lapsing=count_if(col("held_out") & ~col("returned")),
    )
    held_out = examples.filter("held_out")
    if counts["training"]:
        estimator = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=20, tol=1e-4
        )
        predictions = _train(estimator, examples, output).transform(held_out)
        predictions = predictions.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        predictions = held_out.withColumn("probability", lit(0.5))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = (
        evaluator.evaluate(predictions)
        if counts["returning"] and counts["lapsing"]
        else None
    )
    _write_report(tweets.sparkSession, output, area_under_roc=auc)
    return predictions.select(*PAIR_KEY, "past_count", "returned", "probability")


def retweet_cases(raw_tweets: DataFrame) -> DataFrame:
    """Build features and the label `actual`, ln(1 + retweets), for original tweets."""
    log_followers = log1p("user.followers_count")
    day_angle = unix_seconds(parse_created_at("created_at")) * (2 * math.pi / DAY)
    originals = raw_tweets.filter(
        col("retweeted_status").isNull() & (col("retweet_count") >= 0)
    )
    return originals.select(
        "id",
        log1p("retweet_count").alias("actual"),
        (col("id") % _HOLD_OUT_EVERY == 0).alias("held_out"),
        _assemble_features(
            log_followers,
            log_followers.isNull(),
            *(greatest(log_followers - knot, lit(0)) for knot in _FOLLOWER_KNOTS),
            log1p(length("user.description")),
            log1p(length("text")),
            col("text").contains("://"),
            col("text").startswith("@"),
            array_size("entities.hashtags") > 0,
            log1p(array_size("entities.hashtags")),
            sin(day_angle),
            cos(day_angle),
        ),
    )


def forecast_retweets(raw_tweets: DataFrame, output: str) -> DataFrame:
    """Return the `actual` and `predicted` log retweet counts for held-out tweets."""
    train_mean = avg(when(~col("held_out"), col("actual")))
    examples, metrics = stash_with_metrics(
        retweet_cases(raw_tweets), "retweet-cases", mean=train_mean
    )
    held_out = examples.filter("held_out")
    if metrics["mean"] is None:
        predictions = held_out.withColumn("predicted", lit(0.0))
    else:
        estimator = LinearRegression(
            labelCol="actual", predictionCol="predicted", solver="normal", regParam=1e-3
        )
        predictions = _train(estimator, examples, output).transform(held_out)

    def rmse(estimate: Column) -> Column:
        return sqrt(avg((col("actual") - estimate) ** 2))

    model_rmse, baseline_rmse = predictions.agg(
        rmse(col("predicted")), rmse(lit(metrics["mean"]))
    ).first()
    _write_report(
        raw_tweets.sparkSession, output, rmse=model_rmse, baseline_rmse=baseline_rmse
    )
    return predictions.select("id", "actual", "predicted")
