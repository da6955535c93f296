"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of iterative jobs, can be read column
by column, and tells the optimizer its true size.
"""

import tempfile
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession

from tweetloom.sources.files import locate, unique_name
from tweetloom.sources.tables import write_with_metrics, write_table

_RUN_FOLDER = unique_name("tweetloom")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tweetloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return this run's scratch directory under the shared checkpoint directory."""
    return f"{_scratch_root(spark)}/{_RUN_FOLDER}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{scratch_folder(spark)}/{unique_name(label)}"


def stash(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table so it can be reused without recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def stash_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `stash`, but also return the metrics from `write_with_metrics`."""
    return write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, label), **aggregates
    )


class IterationCheckpoint:
    """Checkpoints the state of an iterative job, retaining only the last two iterations on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folders: deque[str] = deque()

    def save(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return it with the metrics from `write_with_metrics`."""
        self._folders.append(new_scratch_path(rows.sparkSession, self._label))
        result = write_with_metrics(rows, self._folders[-1], **aggregates)
        if len(self._folders) > 2:
            _delete_scratch_folder(rows.sparkSession, self._folders.popleft())
        return result


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from it."""
    _delete_scratch_folder(spark, scratch_folder(spark))


def _delete_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = locate(spark, scratch_path)
    file_system.delete(hadoop_path, True)
