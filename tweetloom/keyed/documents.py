"""Read the JSON contact documents in the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, forall, isnotnull, posexplode, when

from tweetloom.functions.encoding import from_strict_json
from tweetloom.keyed.cells import DOCUMENT_QUALIFIER, COLUMN_FAMILY
from tweetloom.operators.ordering import first_per_key
from tweetloom.operators.skew import hot_key_rows, hot_keys, salted_join

_DOCUMENT_SCHEMA = (
    "array<struct<cid: string, hscore: double, intscore: double, abs_latest: string>>"
)

# Each lookup result includes a full document, which can be as large as this many typical rows.
_ROWS_PER_DOCUMENT = 100


def get_latest_documents(cells_df: DataFrame, order: str = "written_at") -> DataFrame:
    """Return the latest version of the document cell for each row key."""
    is_document = (col("family") == COLUMN_FAMILY) & (
        col("qualifier") == DOCUMENT_QUALIFIER
    )
    return first_per_key(cells_df.filter(is_document), ["row_key"], [desc(order)])


def look_up_documents(
    requests_df: DataFrame, cells_df: DataFrame, order: str = "written_at"
) -> DataFrame:
    """Left join distinct requests to each user's latest document (`data`) and add a `found` flag."""
    documents_df = get_latest_documents(cells_df, order).select(
        col("row_key").alias("user_id_str"), order, col("cell_value").alias("data")
    )
    request_keys_df = requests_df.select("request_id", "user_id_str")
    hot_key_threshold = hot_key_rows(requests_df.sparkSession) // _ROWS_PER_DOCUMENT
    joined_df = salted_join(
        request_keys_df.distinct(),
        documents_df,
        "user_id_str",
        "left",
        spread=["request_id"],
        hot=hot_keys(request_keys_df, "user_id_str", above=hot_key_threshold),
        fans_out=True,
    )
    return joined_df.select(
        *request_keys_df.columns, col(order).isNotNull().alias("found"), order, "data"
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse documents into (row_key, entries, bad_value).

    A valid document is a single JSON array of objects whose scores are numeric, null or missing.
    Invalid documents have null `entries` and their raw text in `bad_value`.
    """
    parsed_df = documents_df.withColumn(
        "entries", from_strict_json(col("cell_value"), _DOCUMENT_SCHEMA)
    )
    is_valid = forall("entries", isnotnull).eqNullSafe(True)
    return parsed_df.select(
        "row_key",
        when(is_valid, col("entries")).alias("entries"),
        when(~is_valid, col("cell_value")).alias("bad_value"),
    )


def edges(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one edge per entry, numbered from 1 within each document."""
    exploded_df = parsed_df.select(
        "row_key", posexplode("entries").alias("place", "entry")
    )
    entry_no = (col("place") + 1).alias("entry_no")
    return exploded_df.select(col("row_key").alias("uid"), entry_no, "entry.*")
