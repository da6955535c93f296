"""A generic reader that loads any table written by the library, given only its path."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.keyed.cells import LAST_WRITE_WINS
from tweetloom.sources.batches import (
    KEEP_LATEST,
    SNAPSHOTS,
    BatchTable,
    SnapshotTable,
    UpsertTable,
    read_merge_metadata,
)
from tweetloom.streaming import event_time, tables

_MERGE_RULES = (
    KEEP_LATEST,
    LAST_WRITE_WINS,
    tables.LATEST_SIGHTING,
    tables.PAIR_ACTIVITY,
    event_time.HOURLY_COUNTS,
    event_time.CONVERSATIONS,
    event_time.KEEP_ALL,
)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table or a batch table, applying any merge rule in its metadata."""
    if merge_metadata := read_merge_metadata(spark, path):
        rule_name, keys = merge_metadata
        if rule_name == SNAPSHOTS:
            return SnapshotTable(spark, path).read()
        return UpsertTable(
            spark, path, keys, {rule.name: rule for rule in _MERGE_RULES}[rule_name]
        ).read()
    batch_table = BatchTable(spark, path)
    return batch_table.read() if batch_table.batches() else spark.read.parquet(path)
