"""Keyed table jobs that read and write files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tweetloom.keyed import cells, documents
from tweetloom.keyed.external import ConnectionFactory, send_cells
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import (
    KEEP_LATEST,
    BatchTable,
    UpsertTable,
    read_merge_metadata,
)
from tweetloom.sources.files import unique_name
from tweetloom.sources.lines import read_lines
from tweetloom.sources.scratch import stash
from tweetloom.sources.tables import write_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The keyed table version created by a load, and the rejected line count."""

    version: int
    rejected_lines: int


@dataclass(frozen=True)
class SendResult:
    """The external store's receipt for each put in a load, and the rejected line count."""

    receipts: DataFrame
    rejected_lines: int


def keyed_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the (row_key, family, qualifier, cell_value) table at `path`; empty if none exists."""
    is_streaming = read_merge_metadata(spark, path) == (
        cells.LAST_WRITE_WINS.name,
        list(cells.CELL_KEY),
    )
    return UpsertTable(
        spark,
        path,
        cells.CELL_KEY,
        cells.LAST_WRITE_WINS if is_streaming else KEEP_LATEST,
    )


def import_cells(cells_df: DataFrame, table: UpsertTable) -> None:
    """Initialize a keyed table with the latest version of each stored cell. Idempotent."""
    latest_df = cells.get_latest_cells(cells_df, "written_at")
    table.append(latest_df.select(*cells.CELL_KEY, "cell_value"), "import")


def bulk_load(
    source_path: str,
    table: UpsertTable,
    quarantine_path: str,
    layout: cells.LineLayout = cells.DOCUMENT_LAYOUT,
    name: str | None = None,
    line_end: str | None = None,
    in_place: bool = False,
) -> LoadResult:
    """Atomically upsert a directory or glob of delimited files into the keyed table.

    Each cell takes its value from its last line, by file name and position in the file. Rejected
    lines are written to `quarantine_path`. A load is skipped if one with the same `name` has already
    completed. Use `in_place` for files with few duplicate keys; see `get_latest_cells`.
    """
    if table.rule != KEEP_LATEST:
        raise ValueError(
            f"{table.path} belongs to a stream; land the files in its source folder"
        )
    spark = table.spark
    name = name or unique_name("load")
    lines_df = read_lines(spark, source_path, line_end)
    batch, rejected_count = run_concurrently(
        spark,
        lambda: table.append(_lines_to_cells(lines_df, layout, in_place), name),
        lambda: _quarantine_rejected_lines(lines_df, layout, quarantine_path, name),
    )
    log.info("%s is version %d; %d lines rejected", name, batch.version, rejected_count)
    return LoadResult(batch.version, rejected_count)


def send_load(
    spark: SparkSession,
    source_path: str,
    connect: ConnectionFactory,
    table_name: str,
    quarantine_path: str,
    layout: cells.LineLayout = cells.DOCUMENT_LAYOUT,
    line_end: str | None = None,
) -> SendResult:
    """Load files like `bulk_load`, but into an external store's table, with one put per row key.

    Returns only if every put succeeds. A failed load is safe to retry.
    """
    lines_df = read_lines(spark, source_path, line_end)
    rejected_count = _quarantine_rejected_lines(
        lines_df, layout, quarantine_path, unique_name("load")
    )
    receipts_df = send_cells(_lines_to_cells(lines_df, layout), connect, table_name)
    log.info("%s took every put; %d lines rejected", table_name, rejected_count)
    return SendResult(receipts_df, rejected_count)


def _lines_to_cells(
    lines_df: DataFrame, layout: cells.LineLayout, in_place: bool = False
) -> DataFrame:
    puts_df = cells.lines_to_puts(lines_df, "position", layout)
    return cells.get_latest_cells(puts_df, "position", in_place).drop("position")


def _quarantine_rejected_lines(
    lines_df: DataFrame, layout: cells.LineLayout, quarantine_path: str, name: str
) -> int:
    spark = lines_df.sparkSession
    rejected_df = cells.rejected_lines(lines_df, layout)
    batch = BatchTable(spark, quarantine_path).append(
        rejected_df.drop("position"), name
    )
    return spark.read.schema("reason string").parquet(batch.folder).count()


def unpack_documents(cells_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Extract edges from the latest documents, writing invalid documents to `quarantine_path`."""
    parsed_df = stash(
        documents.parse_documents(documents.get_latest_documents(cells_df)), "documents"
    )
    _, quarantine_metrics = write_with_metrics(
        parsed_df.drop("entries").dropna(subset="bad_value"), quarantine_path
    )
    log.info(
        "%d documents are unreadable; see %s",
        quarantine_metrics["rows"],
        quarantine_path,
    )
    return documents.edges(parsed_df)
