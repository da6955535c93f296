"""Keyed table queries over a directory of input tables. All writes go to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.keyed import cells, documents, external, jobs
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import UpsertTable
from tweetloom.sources.lines import unpack_lines
from tweetloom.sources.scratch import new_scratch_path
from tweetloom.sources.tables import read_input_table, write_table

_NOTES_LAYOUT = cells.LineLayout(header=("uid", "data", "note"))


def _write_load_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_lines(
        read_input_table(spark, data_dir, "load_lines"), new_scratch_path(spark, "load")
    )


def _load(
    source_path: str, table: UpsertTable, layout: cells.LineLayout
) -> jobs.LoadResult:
    quarantine_path = new_scratch_path(table.spark, "quarantine")
    return jobs.bulk_load(source_path, table, quarantine_path, layout, line_end="\n")


def keyed_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load delimited key and document lines into a new keyed table and return its cells.

    One cell per row key, from its last line. Invalid lines are counted and quarantined without
    failing the load.
    """
    table = jobs.keyed_table(spark, new_scratch_path(spark, "keyed"))
    _load(_write_load_files(spark, data_dir), table, cells.DOCUMENT_LAYOUT)
    return table.read()


def keyed_load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load lines with an optional note after the document into a new keyed table.

    Deduplication is per cell, so a later line without a note leaves an earlier note in place.
    """
    table = jobs.keyed_table(spark, new_scratch_path(spark, "keyed"))
    _load(_write_load_files(spark, data_dir), table, _NOTES_LAYOUT)
    return table.read()


def keyed_store_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the puts that would write the `keyed_load_wide` cells to the external table "ft".

    One row per row key, as recorded by the dry-run client.
    """
    source_path = _write_load_files(spark, data_dir)
    quarantine_path = new_scratch_path(spark, "quarantine")
    result = jobs.send_load(
        spark,
        source_path,
        external.dry_run(),
        "ft",
        quarantine_path,
        _NOTES_LAYOUT,
        "\n",
    )
    return external.parse_recorded_puts(result.receipts)


def keyed_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a bulk load into a populated keyed table and return each cell with its merge action.

    `action` is inserted, updated, unchanged or kept. Loaded values override all stored versions.
    """
    table = jobs.keyed_table(spark, new_scratch_path(spark, "keyed"))
    source_path, _ = run_concurrently(
        spark,
        lambda: _write_load_files(spark, data_dir),
        lambda: jobs.import_cells(
            read_input_table(spark, data_dir, "stored_cells"), table
        ),
    )
    return table.outcome(_load(source_path, table, cells.DOCUMENT_LAYOUT).version)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that the bulk loader rejects, with the reason.

    `reason` is too_few_fields, too_many_fields or empty_key.
    """
    rejected_df = cells.rejected_lines(read_input_table(spark, data_dir, "load_lines"))
    return write_table(rejected_df, new_scratch_path(spark, "quarantine"))


def keyed_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 row keys that split a bulk load into 16 evenly sized ranges."""
    return cells.compute_split_points(
        cells.lines_to_puts(read_input_table(spark, data_dir, "load_lines"), "line_no")
    )


def keyed_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest contact document for each request.

    One row per `request_id`, even when `found` is false. Documents are returned as stored,
    without validation.
    """
    requests_df = read_input_table(spark, data_dir, "contact_requests")
    return documents.look_up_documents(
        requests_df, read_input_table(spark, data_dir, "stored_cells")
    )


def stored_documents_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the store's latest contact documents into an edge table.

    One row per user and `entry_no`. An invalid document produces no rows and is quarantined, with
    no fallback to an older version.
    """
    cells_df = read_input_table(spark, data_dir, "stored_cells")
    return jobs.unpack_documents(cells_df, new_scratch_path(spark, "quarantine"))
