"""Shared streaming infrastructure: job directories, exactly-once writes and tweet deduplication.

Spark may replay a micro-batch after a restart. To keep writes idempotent, jobs write only to batch
tables, which commit each batch name once, and derive that name from the micro-batch ID.

No job uses an event-time watermark: tweets can arrive arbitrarily late, one bad timestamp could
advance the watermark by years, and results must not depend on micro-batch boundaries. The state
store holds only tweet IDs; all other state is stored in the tables as mergeable partial results.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tweetloom.ingest.cleaning import GRAPH_RULES, get_arrival_order_column
from tweetloom.session import settings
from tweetloom.sources.batches import Batch, BatchTable

# Tweet IDs outgrow the heap, so store them in RocksDB and checkpoint only each batch's new IDs.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

COMPACTION_FAN_IN = 16

_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _stream_settings(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Override the session config only during query startup, when the query copies it."""
    with _STREAM_START_LOCK:
        overrides = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        if tasks:
            overrides["spark.sql.shuffle.partitions"] = str(tasks)
        with settings(spark, overrides):
            yield


def _pre_deduplicate(ids: DataFrame) -> DataFrame:
    """Drop most duplicates of hot IDs before the shuffle; streaming `dropDuplicates` does not."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"id": batch["id"].unique()}) for batch in batches)

    return ids.mapInArrow(deduplicate_batches, "id bigint")


def with_new_ids(rows: DataFrame, valid_df: DataFrame, id_ttl: str | None) -> DataFrame:
    """Union the `rows` stream with an `is_new` marker row when an ID first appears in `valid_df`.

    Spark's built-in deduplication keeps an arbitrary row within a micro-batch, so it is used only
    to detect new IDs. `first_arrivals` then selects the earliest record for each.
    """
    ids = _pre_deduplicate(valid_df.select("id"))
    if id_ttl:
        timestamped_ids = ids.withColumn("seen_at", current_timestamp())
        new_ids = timestamped_ids.withWatermark(
            "seen_at", id_ttl
        ).dropDuplicatesWithinWatermark(["id"])
    else:
        new_ids = ids.dropDuplicates()
    return rows.unionByName(
        new_ids.select("id", lit(True).alias("is_new")), allowMissingColumns=True
    )


def first_arrivals(batch_df: DataFrame) -> DataFrame:
    """Return the first record to arrive for each new tweet in a `with_new_ids` micro-batch."""
    tweet_struct = struct(*batch_df.drop("is_new").columns)
    arrival_order = when(isnull("is_new"), col(get_arrival_order_column(batch_df)))
    deduplicated_df = batch_df.groupBy("id").agg(
        min_by(tweet_struct, arrival_order).alias("first"),
        bool_or("is_new").alias("is_new"),
    )
    return deduplicated_df.filter("is_new").select("first.*")


def _materialise(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[None]:
    """Cache a micro-batch so that multiple actions do not each rerun its stateful operators."""
    rows.persist()
    try:
        _materialise(rows)
        yield
    finally:
        rows.unpersist()


def append_and_compact(table: BatchTable, rows: DataFrame, name: str) -> Batch:
    """Append a micro-batch to a table, then compact the table to limit small files."""
    if table.find(name):
        # The batch is already committed, but the state store advances only if it is computed.
        _materialise(rows)
    batch = table.append(rows, name)
    table.compact(COMPACTION_FAN_IN)
    return batch


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        tasks: int | None = None,
        forget_ids_after: str | None = None,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        With a `trigger_interval` such as "1 minute", the query keeps running. Otherwise it stops
        after processing all available data.

        `tasks` is the number of shuffle partitions. It defaults to the session's setting and is
        fixed at the first start.

        Tweet IDs stay in the state store indefinitely unless `forget_ids_after` sets a TTL such as
        "30 days", after which a duplicate counts as new. Set it on every start of a job or on none.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        prepared_stream = self.prepare(stream, forget_ids_after)
        writer = prepared_stream.writeStream.foreachBatch(self._on_batch).trigger(
            **trigger
        )
        with _stream_settings(self.spark, tasks):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def prepare(self, stream: DataFrame, id_ttl: str | None) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, name: str) -> None:
        """Write one micro-batch of the prepared stream to the job's tables as batch `name`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, f"batch-{batch_id}")


class TweetJob(StreamJob):
    """Base class for jobs that deduplicate raw tweets, keeping the first valid record per ID."""

    rules = GRAPH_RULES

    @abstractmethod
    def narrow(self, valid_df: DataFrame) -> DataFrame:
        """Select the columns the job needs, including `id` and `arrival_no`."""

    @abstractmethod
    def absorb(self, tweets: DataFrame, name: str) -> None:
        """Write the new tweets in one micro-batch to the job's tables as batch `name`."""

    def prepare(self, stream: DataFrame, id_ttl: str | None) -> DataFrame:
        valid_df = stream.filter(self.rules.passes())
        return with_new_ids(self.narrow(valid_df), valid_df, id_ttl)

    def process(self, batch_df: DataFrame, name: str) -> None:
        self.absorb(first_arrivals(batch_df).drop("arrival_no"), name)
