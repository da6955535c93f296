"""Versioned Parquet tables updated in atomic, named batches.

Each write attempt gets its own directory, `<table>/<version>-<name>`, and is committed only once
Spark writes the `_SUCCESS` marker. Partial writes are therefore never visible, retries are detected
by batch name, and nothing is modified or deleted in place. Each table assumes a single writer.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, struct, when

from tweetloom.operators.ordering import first_per_key
from tweetloom.sources.files import exists, escape_glob, make_folder, glob_paths, move

# Name prefix of a compacted batch, which supersedes all earlier batches from a given version on.
_MERGED_MARKER = "_since"

# Batches compacted at least this many versions ago are archived in a subdirectory, by name.
_GRACE_VERSIONS = 64
_RETIRED_MARKER = "_retired"

# Name prefix of the empty marker directory that records a table's merge rule and keys.
_MERGE_RULE = "_merge"
SNAPSHOTS = "snapshots"


class Batch(NamedTuple):
    """A single attempt to write a batch."""

    version: int
    name: str
    folder: str

    @property
    def covers(self) -> range:
        """The range of versions whose rows this batch contains."""
        start = (
            self.name.removeprefix(_MERGED_MARKER)
            if self.name.startswith(_MERGED_MARKER)
            else self.version
        )
        return range(int(start), self.version + 1)


class BatchTable:
    """A table to which each named batch is appended exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batches(self, as_of: int | None = None) -> list[Batch]:
        """List the active batches, oldest first, optionally as of a given version."""
        attempts, active = self._attempts(), []
        if (
            attempts
            and as_of is not None
            and as_of < attempts[-1].version - _GRACE_VERSIONS
        ):
            attempts = sorted(attempts + self._attempts(f"{_RETIRED_MARKER}/*/"))
        for batch in reversed(attempts):
            if (as_of is None or batch.version <= as_of) and self._is_finished(batch):
                active.append(batch)
                as_of = batch.covers.start - 1
        return active[::-1]

    def find(self, name: str) -> Batch | None:
        """Return the committed batch with the given name, or None."""
        attempts = self._attempts() + self._attempts(
            f"{_RETIRED_MARKER}/{escape_glob(name)}/"
        )
        matches = (batch for batch in attempts if batch.name == name)
        return next(filter(self._is_finished, matches), None)

    def commit(self, name: str, write_fn: Callable[[Batch], object]) -> Batch:
        """Write a new batch with `write_fn`, unless one with this name is already committed."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"{name!r} cannot name a batch: use letters, digits, '.', '_', '-'"
            )
        return self.find(name) or self._attempt(name, write_fn)

    def append(self, rows: DataFrame, name: str) -> Batch:
        """Append the rows, unless a batch with this name is already committed."""
        return self.commit(name, lambda batch: self._write(rows, batch))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table, optionally as of a given version."""
        return self._combine(self.batches(as_of))

    def compact(self, fan_in: int = 16) -> None:
        """Compact the latest `fan_in` batches into one.

        Skipped if the oldest of them covers more versions than the rest combined. Calling this
        after every batch keeps the number of batches to read low, and rewrites a row only when
        the number of batches doubles.
        """
        candidates = self.batches()[-fan_in:]
        version_counts = [len(batch.covers) for batch in candidates]
        if len(candidates) == fan_in and version_counts[0] <= sum(version_counts[1:]):
            name = f"{_MERGED_MARKER}{candidates[0].covers.start}"
            self._attempt(
                name, lambda batch: self._write(self._combine(candidates), batch)
            )
            self._retire()

    def _retire(self) -> None:
        """Archive obsolete batches to keep listings short. Lookups by name or version still work."""
        attempts = self._attempts()
        cutoff_version = attempts[-1].version - _GRACE_VERSIONS
        retained = self.batches(cutoff_version)
        for batch in attempts:
            if batch.version <= cutoff_version and batch not in retained:
                archive_dir = f"{self.path}/{_RETIRED_MARKER}/{batch.name}"
                move(
                    self.spark,
                    batch.folder,
                    f"{archive_dir}/{batch.version:08d}-{batch.name}",
                )

    def _attempts(self, subdir: str = "") -> list[Batch]:
        attempts = []
        for batch_dir in glob_paths(self.spark, f"{self.path}/{subdir}[0-9]*-*"):
            version, name = batch_dir.rsplit("/", 1)[1].split("-", 1)
            attempts.append(Batch(int(version), name, batch_dir))
        return sorted(attempts)

    def _is_finished(self, batch: Batch) -> bool:
        return exists(self.spark, f"{batch.folder}/_SUCCESS")

    def _attempt(self, name: str, write_fn: Callable[[Batch], object]) -> Batch:
        version = max((attempt.version for attempt in self._attempts()), default=0) + 1
        batch = Batch(version, name, f"{self.path}/{version:08d}-{name}")
        write_fn(batch)
        if not self._is_finished(batch):
            raise RuntimeError(
                f"{batch.folder} got no _SUCCESS file; batch tables depend on it"
            )
        return batch

    def _write(self, rows: DataFrame, batch: Batch) -> None:
        rows.write.parquet(batch.folder)

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        return self.spark.read.parquet(*(batch.folder for batch in batches))

    def _combine(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan(batches)


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot."""

    def _write(self, rows: DataFrame, batch: Batch) -> None:
        make_folder(self.spark, f"{self.path}/{_MERGE_RULE}-{SNAPSHOTS}")
        super()._write(rows, batch)

    def _combine(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan(batches[-1:])


class MergeRule(NamedTuple):
    """The strategy for merging the batches of a keyed table.

    `merge` combines the rows of consecutive batches, tagged with their `version`, into one batch.
    By default the latest row per key is kept. `present` transforms the merged rows for readers.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows


KEEP_LATEST = MergeRule("newest")


def read_merge_metadata(spark: SparkSession, path: str) -> tuple[str, list[str]] | None:
    """Return the merge rule name and keys recorded for a table, or None if it has none."""
    for marker in glob_paths(spark, f"{path}/{_MERGE_RULE}-*"):
        _, rule, *keys = marker.rsplit("/", 1)[1].split("-")
        return rule, keys
    return None


class UpsertTable(BatchTable):
    """A keyed, merge-on-read table.

    A batch contains only the keys it changes, so write cost scales with batch size. The merge rule
    and keys are stored with the table and must match when it is opened. Files are sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rule: MergeRule = KEEP_LATEST,
    ):
        super().__init__(spark, path)
        self.keys, self.rule = list(keys), rule
        if (metadata := read_merge_metadata(spark, path)) not in (
            None,
            (rule.name, self.keys),
        ):
            raise ValueError(
                f"{path} is merged by {metadata}; open it with `read_stored`"
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.rule.present(super().read(as_of))

    def versions(self, as_of: int | None = None) -> DataFrame:
        """Read the unmerged row versions, optionally as of a given table version."""
        return self._scan(self.batches(as_of))

    def outcome(self, version: int) -> DataFrame:
        """Return the latest row per key as of `version`, with the `action` that version applied.

        The action is inserted, updated, unchanged (rewritten identically) or kept (not written).
        """
        versions = self.versions(version)
        row = struct(*versions.drop(*self.keys, "version").columns)
        is_earlier = col("version") < version
        old_row = max_by(row, when(is_earlier, col("version")))
        new_row = max_by(row, when(~is_earlier, col("version")))
        action = (
            when(new_row.isNull(), "kept")
            .when(old_row.isNull(), "inserted")
            .when(old_row == new_row, "unchanged")
            .otherwise("updated")
        )
        latest = versions.groupBy(*self.keys).agg(
            coalesce(new_row, old_row).alias("row"), action.alias("action")
        )
        return latest.select(*self.keys, "row.*", "action")

    def _write(self, rows: DataFrame, batch: Batch) -> None:
        marker = "-".join([_MERGE_RULE, self.rule.name, *self.keys])
        make_folder(self.spark, f"{self.path}/{marker}")
        versioned = rows.withColumn("version", lit(batch.version))
        versioned.sortWithinPartitions(*self.keys).write.parquet(batch.folder)

    def _combine(self, batches: Sequence[Batch]) -> DataFrame:
        rows = self._scan(batches)
        merge_fn = self.rule.merge or partial(
            first_per_key, keys=self.keys, order=[desc("version")]
        )
        return (merge_fn(rows) if len(batches) > 1 else rows).drop("version")
