"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def unique_name(label: str) -> str:
    """Generate a unique name prefixed with `label`."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob, fetching them all from the JVM in a single call."""
    fs, hadoop_path = locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def require_writable(spark: SparkSession, overwrite: bool, *paths: str) -> None:
    """Fail fast if an output path exists and `overwrite` is not set."""
    for path in () if overwrite else paths:
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists already; ask for overwrite to replace it"
            )


@contextmanager
def output_folder(spark: SparkSession, path: str, overwrite: bool) -> Iterator[str]:
    """Yield the directory to write to for an output whose final location is `path`.

    Existing output is replaced only if `overwrite` is set, and only after the write succeeds. It
    is kept as a backup in a sibling directory whose name Spark's readers ignore.
    """
    require_writable(spark, overwrite, path)
    if not overwrite or not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    staging_dir, backup_dir = (
        posixpath.join(parent, unique_name(f"_{name}-{suffix}"))
        for suffix in ("new", "old")
    )
    yield staging_dir
    move(spark, path, backup_dir)
    move(spark, staging_dir, path)
    log.info("replaced %s; what it held is now in %s", path, backup_dir)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory under `parent` and delete that directory on exit."""
    staging_dir = posixpath.join(parent, unique_name("_staging"))
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = locate(spark, staging_dir)
        fs.delete(hadoop_path, True)
