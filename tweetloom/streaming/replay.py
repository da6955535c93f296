"""Backfill a streaming job from an archive table.

The archive is split into chunks that are moved into a landing directory one at a time. The job
restarts from its checkpoint for each chunk, as it would when run on a schedule. Each chunk is a
single micro-batch to preserve row order, so a large archive gets more chunks than `parts` requests.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tweetloom.ingest.cleaning import get_arrival_order_column
from tweetloom.session import shuffle_partitions, run_concurrently
from tweetloom.sources.files import move
from tweetloom.sources.lines import unpack_lines, watch_lines
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.tables import write_table
from tweetloom.streaming.runner import StreamJob

_ROWS_PER_TASK = 1_000_000
_ROWS_PER_PART = 500_000_000


def replay_rows(archive: DataFrame, job: StreamJob, parts: int = 3) -> DataFrame:
    """Replay a table through a job as Parquet files and return the job's result."""
    read_stream = job.spark.readStream.schema(archive.schema).parquet
    return _replay(archive, job, parts, write_table, read_stream)


def replay_lines(archive: DataFrame, job: StreamJob, parts: int = 3) -> DataFrame:
    """Replay numbered lines through a job as gzip text files and return the job's result."""
    write_chunk = partial(unpack_lines, compression="gzip")
    read_stream = partial(watch_lines, job.spark, line_end="\n", max_bytes=None)
    return _replay(archive, job, parts, write_chunk, read_stream)


def _replay(
    archive: DataFrame,
    job: StreamJob,
    parts: int,
    write_chunk: Callable[[DataFrame, str], object],
    read_stream: Callable[[str], DataFrame],
) -> DataFrame:
    spark = job.spark
    order = col(get_arrival_order_column(archive))
    row_count = archive.count()
    parts = max(parts, row_count // _ROWS_PER_PART)
    percentiles = [i / parts for i in range(parts)]
    (lower_bounds,) = archive.agg(
        percentile_approx(order, percentiles, 30 * parts)
    ).first()
    chunks = [
        archive.filter(predicate)
        for predicate in _range_predicates(order, (lower_bounds or [])[1:])
    ]
    staging_dirs = [new_scratch_path(spark, "waiting") for _ in chunks]
    run_concurrently(
        spark, *(partial(write_chunk, *args) for args in zip(chunks, staging_dirs))
    )

    # Spark does not adapt a stream's partition count to its data, and each partition has a state store.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    num_partitions = min(target_partitions, shuffle_partitions(spark))
    landing_dir = new_scratch_path(spark, "landing")
    for chunk_index, staging_dir in enumerate(staging_dirs):
        move(spark, staging_dir, f"{landing_dir}/{chunk_index:06d}")
        job.start(
            read_stream(f"{landing_dir}/*"), tasks=num_partitions
        ).awaitTermination()
    return job.result()


def _range_predicates(order: Column, boundaries: list[int]) -> list[Column]:
    """Return predicates that split `order` into disjoint ranges at the given boundaries."""
    if not boundaries:
        return [lit(True)]
    inner_ranges = (
        (order > low) & (order <= high) for low, high in pairwise(boundaries)
    )
    return [order <= boundaries[0], *inner_ranges, order > boundaries[-1]]
