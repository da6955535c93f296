"""Hashtag jobs that write files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tweetloom.hashtags.trends import get_top_hashtags
from tweetloom.operators.word_list import WordList
from tweetloom.sources.lines import write_lines
from tweetloom.sources.scratch import stash


def refresh_popular_list(
    tweets: DataFrame,
    current: WordList,
    output: str,
    count: int = 100,
    overwrite: bool = False,
) -> DataFrame:
    """Write the top tags to a new list file and return them, flagged `listed` if in `current`.

    Tags that contain a line break cannot be list entries, so they are returned but not written.
    """
    top_tags = stash(get_top_hashtags(tweets, count), "leading-tags")
    entries = top_tags.filter(~col("tag").rlike(r"[\r\n]"))
    write_lines(entries.orderBy("rank").limit(count).select("tag"), output, overwrite)
    return current.mark(top_tags, "tag", spread=["rank"])
