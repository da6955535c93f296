"""Jobs that write the friend table and its derived datasets."""

import logging

from pyspark.sql import DataFrame

from tweetloom.friends import adjacency
from tweetloom.friends.pairs import symmetrize_pairs, paginate_texts
from tweetloom.friends.scores import changed_pairs, score_pairs
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import UpsertTable
from tweetloom.sources.files import unique_name
from tweetloom.sources.lines import write_lines
from tweetloom.sources.tables import TEXT_HEAVY_OPTIONS, write_with_metrics, write_table

log = logging.getLogger(__name__)

# An active user's hashtags are repeated for each contact. A large Parquet dictionary stores them
# once per row group, and frequent size checks keep the writer from buffering hundreds of such rows.
_FRIEND_TABLE_OPTIONS = TEXT_HEAVY_OPTIONS | {
    "parquet.dictionary.page.size": 64 * 2**20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
}


def write_friend_table(
    friends: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write any variant of the friend table and return the written table."""
    return write_table(friends, output, overwrite, _FRIEND_TABLE_OPTIONS)


def export_documents(
    documents: DataFrame, output: str, quarantine_path: str, overwrite: bool = False
) -> DataFrame:
    """Write text files for the bulk loader and read them back as (uid, line, entry_count).

    Documents whose user ID is not a valid key are written to `quarantine_path` first.
    """
    is_exportable = adjacency.is_exportable()
    _, quarantine_metrics = write_with_metrics(
        documents.filter(~is_exportable), quarantine_path, overwrite
    )
    log.info(
        "%d documents cannot be exported; see %s",
        quarantine_metrics["rows"],
        quarantine_path,
    )
    write_lines(adjacency.to_lines(documents.filter(is_exportable)), output, overwrite)
    return adjacency.describe_lines(
        documents.sparkSession.read.text(output).toDF("line")
    )


def write_pages(
    friends: DataFrame, output: str, page_size: int = 100, overwrite: bool = False
) -> DataFrame:
    """Write the contact pages, sorted by user and page number within each file."""
    sorted_pages = adjacency.pages(friends, page_size).sortWithinPartitions(
        "uid", "page_no"
    )
    return write_table(sorted_pages, output, overwrite)


def load_contact_cells(
    tweets: DataFrame,
    popular_tags: WordList,
    table: UpsertTable,
    batch_name: str | None = None,
) -> None:
    """Load contacts from the stored tweets table into a keyed table as bounded-size cells."""
    scored_pairs, pages = run_concurrently(
        table.spark,
        lambda: score_pairs(tweets, popular_tags),
        lambda: paginate_texts(tweets),
    )
    table.append(
        adjacency.contact_cells(scored_pairs, pages),
        batch_name or unique_name("contacts"),
    )


def write_changes(
    old_df: DataFrame, new_df: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write the changed `pairs` of a friend table and the `users` whose documents are now stale."""
    changes = write_table(changed_pairs(old_df, new_df), f"{output}/pairs", overwrite)
    write_table(
        symmetrize_pairs(changes).select("uid").distinct(), f"{output}/users", overwrite
    )
    return changes
