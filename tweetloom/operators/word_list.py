"""Word list lookups that scale to lists of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
)

from tweetloom.operators.skew import salted_join

MAX_INLINE_WORDS = 10_000


class WordList:
    """A set of lowercase words, backed by a DataFrame with a `word` column.

    A short list is inlined into the expression as a hash set, which avoids a join and a shuffle.
    A longer list is joined as a lookup table.
    """

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        head = [row.word for row in words.limit(max_inline + 1).collect()]
        self.is_short = len(head) <= max_inline
        self._inline = (
            [lit(word) for word in sorted(set(head))] if self.is_short else []
        )
        self._table = words

    def mark(self, df: DataFrame, column: str, spread: Sequence[str]) -> DataFrame:
        """Add a boolean `listed` column: whether the lowercase `column` is in the list.

        `spread` names the columns used to salt the join. They should vary among a word's rows.
        """
        if self.is_short:
            return df.withColumn("listed", col(column).isin(self._inline))
        lookup = self._table.distinct().toDF(column).withColumn("listed", lit(True))
        joined = salted_join(df, lookup, column, "left", spread=spread)
        return joined.select(*df.columns, col("listed").isNotNull().alias("listed"))

    def exclude(self, df: DataFrame, column: str, spread: Sequence[str]) -> DataFrame:
        """Return the rows whose lowercase `column` is not in the list."""
        return self.mark(df, column, spread).filter(~col("listed")).drop("listed")

    def sift(
        self, df: DataFrame, key: str, items: Column, name: str, listed: bool
    ) -> DataFrame:
        """Add the array column `name`: the `items` whose list membership equals `listed`.

        Items are lowercased for the lookup. Order, case and duplicates are preserved in the output.
        `key` must uniquely identify a row.
        """
        if self.is_short:
            filtered = F.filter(
                items, lambda item: lower(item).isin(self._inline) == listed
            )
            return df.withColumn(name, filtered)
        exploded = df.select(key, posexplode(items).alias("place", "item"))
        flagged = self.mark(exploded.withColumn("word", lower("item")), "word", [key])
        ordered = sort_array(collect_list(struct("place", "item")))["item"]
        filtered = (
            flagged.filter(col("listed") == listed)
            .groupBy(key)
            .agg(ordered.alias(name))
        )
        return df.join(filtered, key, "left").withColumn(name, coalesce(name, array()))
