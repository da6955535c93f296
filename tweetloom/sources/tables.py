"""Readers and writers for plain Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader

from tweetloom.schemas import INPUT_TABLES
from tweetloom.sources.files import output_folder

# Approximate micro-batch size when processing a backlog of files.
MAX_BYTES_PER_TRIGGER = 64 << 30

# Writer options for tables that are mostly free text, where zstd compresses far better than Snappy.
TEXT_HEAVY_OPTIONS = {"compression": "zstd"}


def read_input_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def file_stream(
    spark: SparkSession, max_bytes: int | None = MAX_BYTES_PER_TRIGGER
) -> DataStreamReader:
    """Return a reader that streams files in arrival order, about `max_bytes` per micro-batch."""
    return spark.readStream.options(
        **{"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    )


def watch_deliveries(
    spark: SparkSession, path: str, max_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream raw tweets from the Parquet files in a landing directory, using `file_stream`."""
    return (
        file_stream(spark, max_bytes).schema(INPUT_TABLES["raw_tweets"]).parquet(path)
    )


def write_table(
    rows: DataFrame,
    path: str,
    overwrite: bool = False,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a Parquet table with the given writer `options`; return a DataFrame that reads it."""
    spark = rows.sparkSession
    with output_folder(spark, path, overwrite) as output_dir:
        rows.write.options(**(options or {})).parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, overwrite: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `write_table`, but also return metrics observed during the write, with no extra pass.

    The metrics are the given aggregates, keyed by name, plus `rows`, the number of rows written.
    """
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    written_df = write_table(
        rows.observe(observation, count("*").alias("rows"), *metric_exprs),
        path,
        overwrite,
    )
    return written_df, observation.get
