"""Extract user profiles for tweet authors and retweeted authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from tweetloom.functions.times import parse_created_at
from tweetloom.operators.ordering import first_per_key, number_within
from tweetloom.operators.skew import stash_with_hot_keys

USER_COLUMNS = ("user_id_str", "screen_name", "description", "tweet_id_str", "ts")

# Sorts oldest first; null timestamps are treated as the oldest.
_SNAPSHOT_ORDER = ("ts", "seen_in", "is_author")


def _profile_struct(user_column: str, tweet_id_column: str, is_author: bool) -> Column:
    return struct(
        col(f"{user_column}.id_str").alias("user_id_str"),
        col(f"{user_column}.screen_name").alias("screen_name"),
        col(f"{user_column}.description").alias("description"),
        col(tweet_id_column).alias("tweet_id_str"),
        lit(is_author).alias("is_author"),
    )


def extract_profile_snapshots(deduplicated_df: DataFrame) -> DataFrame:
    """Extract author and retweeted author snapshots, both with the outer tweet's timestamp."""
    author = _profile_struct("user", "id_str", True)
    retweeted_author = _profile_struct(
        "retweeted_status.user", "retweeted_status.id_str", False
    )
    is_original = col("retweeted_status.user").isNull()
    timestamped_df = deduplicated_df.withColumn("ts", parse_created_at("created_at"))
    return timestamped_df.select(
        inline(
            when(is_original, array(author)).otherwise(array(author, retweeted_author))
        ),
        "ts",
        col("id").alias("seen_in"),
    )


def latest_sightings(seen: DataFrame) -> DataFrame:
    """Return each user's latest profile snapshot. Can be reapplied to merge partial results."""
    return first_per_key(
        seen, ["user_id_str"], [desc(column) for column in _SNAPSHOT_ORDER]
    )


def get_latest_profiles(deduplicated_df: DataFrame) -> DataFrame:
    """Build the users table from each user's latest snapshot. Null user ids collapse to one row."""
    return latest_sightings(extract_profile_snapshots(deduplicated_df)).select(
        *USER_COLUMNS
    )


def build_profile_versions(deduplicated_df: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same name and description into SCD Type 2 rows."""
    timestamped_df = extract_profile_snapshots(deduplicated_df).dropna(
        subset=["user_id_str", "ts"]
    )
    profile = struct("screen_name", "description").alias("profile")
    user_key = ["user_id_str"]
    snapshots_df, hot_keys = stash_with_hot_keys(
        timestamped_df.select(*user_key, profile, *_SNAPSHOT_ORDER), "seen", *user_key
    )

    ordered_df = number_within(
        snapshots_df,
        user_key,
        _SNAPSHOT_ORDER,
        "place",
        hot_keys,
        {"before": ("profile", 1)},
    )
    changes_df = ordered_df.filter(~col("profile").eqNullSafe(col("before"))).drop(
        "before"
    )
    versions_df = number_within(
        changes_df,
        user_key,
        ["place"],
        "version_no",
        hot_keys,
        {"valid_to": ("ts", -1)},
    )
    return versions_df.select(
        "user_id_str",
        col("version_no").cast("int"),
        "profile.*",
        col("ts").alias("valid_from"),
        "valid_to",
    )
