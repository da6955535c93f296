"""Data quality audits of the records that cleaning drops and their impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from tweetloom.functions.times import DAY, HOUR, parse_created_at, utc_day
from tweetloom.ingest.cleaning import (
    GRAPH_RULES,
    LANGUAGES,
    ValidationRules,
    deduplicate_tweets,
)
from tweetloom.operators.ordering import top_rows

OTHER_LANGUAGES = "other"


def find_invalid_records(
    raw_df: DataFrame, rules: ValidationRules = GRAPH_RULES
) -> DataFrame:
    """Return the full rows that fail validation with their `reason`, one per `arrival_no`."""
    validated_df = raw_df.withColumn("reason", rules.reason())
    return validated_df.filter(col("reason").isNotNull()).dropDuplicates(["arrival_no"])


def find_duplicate_records(
    raw_df: DataFrame, rules: ValidationRules = GRAPH_RULES
) -> DataFrame:
    """Return tweets with multiple valid rows, flagging differences in text or counts.

    Texts are compared by SHA-256 hash to avoid shuffling the full text.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    grouped_deliveries = raw_df.filter(rules.passes()).groupBy(
        "id",
        "arrival_no",
        "received_at",
        unhex(sha2("text", 256)).alias("digest"),
        struct("favorite_count", "retweet_count", "user.followers_count").alias(
            "counts"
        ),
    )
    tweet_stats_df = (
        grouped_deliveries.count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("delivery_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            has_multiple_values("digest").alias("text_differs"),
            has_multiple_values("counts").alias("counts_differ"),
        )
    )
    return tweet_stats_df.filter(col("row_count") > 1)


def coverage_by_language(
    raw_df: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Count raw rows, clean tweets and authors per listed language, grouping the rest as `other`."""
    lang = when(col("lang").isin(*languages), col("lang")).otherwise(OTHER_LANGUAGES)
    raw_counts_df = raw_df.groupBy(lang.alias("lang")).agg(
        count("*").alias("raw_count")
    )
    clean_counts_df = (
        deduplicate_tweets(raw_df, ValidationRules(tuple(languages)))
        .groupBy("lang")
        .agg(
            count("*").alias("kept_count"),
            count_distinct("user.id_str").alias("author_count"),
        )
    )
    language_codes = array_distinct(lit([*languages, OTHER_LANGUAGES]))
    languages_df = raw_df.sparkSession.tvf.explode(language_codes).toDF("lang")
    return (
        languages_df.join(raw_counts_df, "lang", "left")
        .join(clean_counts_df, "lang", "left")
        .fillna(0)
    )


def delays_by_day(deduplicated_df: DataFrame) -> DataFrame:
    """Summarize the delay between tweet creation and arrival, by arrival day."""
    created_at = parse_created_at("created_at")
    delay_seconds = (unix_micros("received_at") - unix_micros(created_at)) / 1_000_000
    delay = col("delay")
    return (
        deduplicated_df.select(
            utc_day("received_at").alias("day"), delay_seconds.alias("delay")
        )
        .groupBy("day")
        .agg(
            count("*").alias("tweet_count"),
            count_if(delay.isNull()).alias("undated"),
            count_if(delay < 0).alias("early"),
            count_if(delay > HOUR).alias("over_an_hour"),
            count_if(delay > DAY).alias("over_a_day"),
            count_if(delay > 7 * DAY).alias("over_a_week"),
            F.max(delay).alias("longest_seconds"),
        )
    )


def get_earliest_tweets(tweets_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` rows of the tweets table by `created_at`, with nulls last."""
    preview_df = tweets_df.select("id", "user_id_str", "created_at", "content")
    earliest_df = top_rows(
        preview_df, [asc_nulls_last("created_at"), "id"], limit, "row_no"
    )
    return earliest_df.select("row_no", *preview_df.columns)
