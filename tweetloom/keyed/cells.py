"""Convert delimited lines to wide-column table cells."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    length,
    lit,
    max_by,
    posexplode,
    size,
    when,
)

from tweetloom.functions.arrays import with_pushdown_barrier
from tweetloom.functions.encoding import split_fields, drop_first_char, drop_last_char
from tweetloom.ingest.cleaning import get_arrival_order_column
from tweetloom.operators.ordering import first_per_key, number_rows, without_repeats
from tweetloom.sources.batches import MergeRule
from tweetloom.sources.scratch import stash_with_metrics

SEPARATOR = "<SEP>"
COLUMN_FAMILY = "cf"
DOCUMENT_QUALIFIER = "data"

CELL_KEY = ["row_key", "family", "qualifier"]


@dataclass(frozen=True)
class LineLayout:
    """Mapping from line fields to cells. The header lists the row key, then the column qualifiers.

    Each line is wrapped in a single pair of quotes; quotes have no other special meaning. Parsing
    therefore drops the first character of the key and the last character of every value.
    """

    separator: str = SEPARATOR
    header: tuple[str, ...] = ("uid", DOCUMENT_QUALIFIER)
    family: str = COLUMN_FAMILY

    def __post_init__(self):
        if not self.separator:
            raise ValueError("the separator must not be empty")
        if len(self.header) < 2 or len(set(self.header)) < len(self.header):
            raise ValueError(
                "the header needs a key and at least one qualifier, all different"
            )


DOCUMENT_LAYOUT = LineLayout()


def split_lines(lines_df: DataFrame, layout: LineLayout = DOCUMENT_LAYOUT) -> DataFrame:
    """Split each `line` into `fields` and add a rejection `reason`, null for valid lines."""
    fields = col("fields")
    reason = (
        when(size(fields) < 2, "too_few_fields")
        .when(size(fields) > len(layout.header), "too_many_fields")
        .when(length(fields[0]) < 2, "empty_key")
        .when(array_contains(fields, ""), "empty_field")
    )
    split_expr = with_pushdown_barrier(split_fields(col("line"), layout.separator))
    return lines_df.withColumn("fields", split_expr).withColumn("reason", reason)


def rejected_lines(
    lines_df: DataFrame, layout: LineLayout = DOCUMENT_LAYOUT
) -> DataFrame:
    """Return the lines that the loader rejects, with their `reason`."""
    return (
        split_lines(lines_df, layout).filter(col("reason").isNotNull()).drop("fields")
    )


def lines_to_puts(
    lines_df: DataFrame, order: str, layout: LineLayout = DOCUMENT_LAYOUT
) -> DataFrame:
    """Explode valid lines into one put per `cell_value`, keeping the `order` column."""
    values = F.slice("fields", 2, len(layout.header) - 1)
    valid_df = split_lines(lines_df, layout).filter(col("reason").isNull())
    exploded_df = valid_df.select(
        drop_first_char(col("fields")[0]).alias("row_key"),
        order,
        posexplode(values).alias("place", "value"),
    )
    return exploded_df.select(
        "row_key",
        lit(layout.family).alias("family"),
        lit(list(layout.header[1:]))[col("place")].alias("qualifier"),
        drop_last_char(col("value")).alias("cell_value"),
        order,
    )


def get_latest_cells(
    versions_df: DataFrame, order: str, in_place: bool = False
) -> DataFrame:
    """Return the put or stored version with the highest `order` value for each cell.

    `in_place` shuffles only cells with multiple versions, but scans the input up to three times.
    """
    deduplicate = without_repeats if in_place else first_per_key
    return deduplicate(versions_df, CELL_KEY, [desc(order)])


def compute_split_points(cells_df: DataFrame, num_ranges: int = 16) -> DataFrame:
    """Return the keys that divide the distinct row keys into equal ranges, to pre-split a store."""
    keys_df, metrics = stash_with_metrics(
        cells_df.select("row_key").distinct(), "row-keys"
    )
    positions = [
        max(1, split_no * metrics["rows"] // num_ranges)
        for split_no in range(1, num_ranges)
    ]
    exploded_positions = posexplode(lit(positions).cast("array<bigint>")).alias(
        "split", "wanted"
    )
    split_keys_df = number_rows(keys_df, ["row_key"], "place").filter(
        col("place").isin(positions)
    )
    return (
        split_keys_df.select("*", exploded_positions)
        .filter(col("wanted") == col("place"))
        .select((col("split") + 1).alias("split_no"), col("row_key").alias("split_key"))
    )


def _merge_last_write_wins(puts: DataFrame) -> DataFrame:
    order = get_arrival_order_column(puts)
    return puts.groupBy(*CELL_KEY).agg(
        max_by("cell_value", order).alias("cell_value"),
        F.max(order).alias(order),
        F.sum("put_count").alias("put_count"),
    )


# Merge rule for streaming tables: keep each cell's last line, whichever batch it arrived in.
LAST_WRITE_WINS = MergeRule("last_line", _merge_last_write_wins)
