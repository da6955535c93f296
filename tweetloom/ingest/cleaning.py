"""Validate, deduplicate and flatten raw tweets."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, size, when

from tweetloom.functions.tags import TAG_SEPARATOR
from tweetloom.functions.times import parse_created_at
from tweetloom.operators.ordering import first_per_key, without_repeats

# Language codes of the tweets included in the contact graph.
LANGUAGES = ("en", "ar", "fr", "in", "pt", "es", "tr", "ja")


def _all_not_null(*columns: str) -> Column:
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for raw tweets."""

    languages: tuple[str, ...] = LANGUAGES
    needs_hashtags: bool = True
    allows_empty: bool = True

    def passes(self) -> Column:
        """Return a predicate that is true for valid tweets and false or null otherwise.

        The predicate can be pushed down to file scans.
        """
        return reduce(operator.and_, self._conditions().values())

    def reason(self) -> Column:
        """Return the name of the first failed check, or null for valid tweets."""
        checks = self._conditions().items()
        return coalesce(
            *(when(~check.eqNullSafe(True), name) for name, check in checks)
        )

    def _conditions(self) -> dict[str, Column]:
        checks = {
            "language": col("lang").isin(*self.languages),
            "tweet_id": _all_not_null("id", "id_str"),
            "user_id": _all_not_null("user.id", "user.id_str"),
        }
        for column in ("text", "created_at"):
            checks[column] = (
                _all_not_null(column) if self.allows_empty else col(column) != ""
            )
        if self.needs_hashtags:
            checks["hashtags"] = size("entities.hashtags") > 0
        return checks


GRAPH_RULES = ValidationRules()


def get_arrival_order_column(raw_df: DataFrame) -> str:
    """Return the arrival order column: collector sequence number, line number or file position."""
    for column in ("arrival_no", "line_no", "position"):
        if column in raw_df.columns:
            return column
    raise ValueError(
        "raw tweets need one of the columns arrival_no, line_no and position"
    )


def deduplicate_tweets(
    raw_df: DataFrame, rules: ValidationRules = GRAPH_RULES, in_place: bool = False
) -> DataFrame:
    """Return the first valid record for each tweet id.

    Validation runs first, so an invalid record never displaces a later valid one.
    `in_place` shuffles only the duplicated tweets, but scans `raw_df` three times.
    """
    deduplicate = without_repeats if in_place else first_per_key
    return deduplicate(
        raw_df.filter(rules.passes()), ["id"], [get_arrival_order_column(raw_df)]
    )


def flatten(deduplicated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten raw tweets to the tweets table schema, followed by `extra_columns`."""
    return deduplicated_df.select(
        "id",
        "id_str",
        col("user.id").alias("user_id"),
        col("user.id_str").alias("user_id_str"),
        col("text").alias("content"),
        concat_ws(TAG_SEPARATOR, "entities.hashtags.text").alias("hashtags"),
        col("in_reply_to_user_id").alias("replier_user_id"),
        col("in_reply_to_user_id_str").alias("replier_id_str"),
        "retweeted_status",
        col("retweeted_status.id_str").alias("retweet_id_str"),
        col("retweeted_status.user.id_str").alias("org_auth_str"),
        parse_created_at("created_at").alias("created_at"),
        *extra_columns,
    )
