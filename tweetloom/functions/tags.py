"""Hashtag normalization for comparisons: tags are lowercased and empty tags are dropped."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, lower, split

TAG_SEPARATOR = ","


def tags(hashtags: Column | str) -> Column:
    """Split a comma-separated hashtag string into tags, preserving order and duplicates."""
    return array_remove(split(lower(hashtags), TAG_SEPARATOR), "")


def distinct_tags(hashtags: Column | str) -> Column:
    """Split a comma-separated hashtag string into distinct tags."""
    return array_distinct(tags(hashtags))
