"""Adjacency formats for the friend table: documents, pages, parallel arrays, cells and export lines.

Each document is a single value, so it must fit in one task. Page size is independent of a user's
contact count, and cell size is also independent of a pair's tweet count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    expm1,
    flatten,
    format_string,
    json_array_length,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
)

from tweetloom.friends.pairs import PAIR_KEY, symmetrize_pairs
from tweetloom.functions.encoding import drop_first_char, drop_last_char
from tweetloom.keyed.cells import SEPARATOR
from tweetloom.operators.ordering import paginate
from tweetloom.operators.skew import merge_by_key, hot_keys

# Fields of a contact document entry, in serialization order.
ENTRY_FIELDS = (
    "cid",
    "hscore",
    "intscore",
    "rp_tw",
    "rt_tw",
    "abs_latest",
    "rp_twlist",
    "rt_twlist",
    "rp_htlist",
    "rt_htlist",
)


def entries(friends: DataFrame) -> DataFrame:
    """Return (uid, cid, entry) with each pair as JSON in both directions; self-pairs appear twice."""
    entry = to_json(struct(*ENTRY_FIELDS), {"ignoreNullFields": "true"})
    return symmetrize_pairs(friends).select(*PAIR_KEY, entry.alias("entry"))


def _collect_entries(user_entries: DataFrame) -> DataFrame:
    """Return (uid, data) with each user's entries sorted by contact ID."""
    sorted_entries = sort_array(collect_list(struct("cid", "data")))
    return merge_by_key(
        user_entries.select(*PAIR_KEY, array("entry").alias("data")),
        ["uid"],
        [F.min("cid").alias("cid"), flatten(sorted_entries["data"]).alias("data")],
        order=["cid"],
        volume=octet_length(col("data")[0].cast("string")),
    ).drop("cid")


def documents(friends: DataFrame) -> DataFrame:
    """Return one row per user with all of their contact entries."""
    return _collect_entries(entries(friends)).withColumn(
        "entry_count", size("data").cast("bigint")
    )


def pages(friends: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate each user's entries by contact ID, splitting hub users across tasks."""
    # Entry size is roughly proportional to the pair's tweet count, and `intscore` is its logarithm.
    hot_users = hot_keys(
        symmetrize_pairs(friends), "uid", size=F.sum(expm1("intscore"))
    )
    return paginate(entries(friends), ["uid"], ["cid"], page_size, hot_users).select(
        "uid",
        "page_no",
        size("page").alias("entry_count"),
        array_min("page.cid").alias("first_cid"),
        array_max("page.cid").alias("last_cid"),
        col("page.entry").alias("data"),
    )


def build_parallel_lists(activity: DataFrame) -> DataFrame:
    """Build per-user parallel arrays of contacts, counts and latest texts from `pair_activity`."""
    entry = struct(
        col("cid").alias("cids"),
        (col("reply_count") + col("retweet_count")).alias("counts"),
        col("latest_reply.tweet").alias("replies"),
        col("latest_retweet.tweet").alias("retweets"),
    )
    grouped_df = _collect_entries(
        symmetrize_pairs(activity).select(*PAIR_KEY, entry.alias("entry"))
    )
    return grouped_df.select(
        "uid", "data.cids", "data.counts", "data.replies", "data.retweets"
    )


def contact_cells(scored_pairs: DataFrame, text_pages: DataFrame) -> DataFrame:
    """Build the document contents as bounded-size cells from `score_pairs` and `paginate_texts`.

    A user's row has one cell per contact in the `contact` column family. The pair's texts go in the
    `reply` and `retweet` families with qualifier `<contact>/<page>`. No grouping by user is needed.
    """

    def to_cells(
        pairs: DataFrame, family: Column, qualifier: Column, *fields: str
    ) -> DataFrame:
        has_distinct_users = col("uid") != col("cid")
        row_keys = when(has_distinct_users, array(*PAIR_KEY)).otherwise(array("uid"))
        keyed_df = pairs.withColumn("row_key", explode(row_keys))
        contact = when(col("row_key") == col("uid"), col("cid")).otherwise(col("uid"))
        return keyed_df.withColumn("contact", contact).select(
            "row_key",
            family.alias("family"),
            qualifier.alias("qualifier"),
            to_json(struct(*fields)).alias("cell_value"),
        )

    summary_fields = (
        "hscore",
        "intscore",
        "reply_count",
        "retweet_count",
        "abs_latest",
    )
    page_qualifier = format_string("%s/%08d", "contact", "page_no")
    contacts = to_cells(scored_pairs, lit("contact"), col("contact"), *summary_fields)
    return contacts.union(
        to_cells(text_pages, col("kind"), page_qualifier, "texts", "hashtags")
    )


def is_exportable() -> Column:
    """Check whether a document's `uid` is a valid key for a delimited line."""
    uid = col("uid")
    return (uid != "") & ~uid.contains(SEPARATOR) & ~uid.rlike(r"[\r\n]")


def to_lines(user_documents: DataFrame) -> DataFrame:
    """Serialize each document as a bulk loader `line`, JSON-escaping any separators in the text."""
    escaped_separator = f"\\u{ord(SEPARATOR[0]):04x}{SEPARATOR[1:]}"
    body = replace(array_join("data", ","), lit(SEPARATOR), lit(escaped_separator))
    line = concat(lit('"'), "uid", lit(f"{SEPARATOR}["), body, lit(']"'))
    return user_documents.select(line.alias("line"))


def describe_lines(lines: DataFrame) -> DataFrame:
    """Parse exported lines into (uid, line, entry_count)."""
    key = substring_index("line", SEPARATOR, 1)
    document = drop_last_char(substring_index("line", SEPARATOR, -1))
    return lines.select(
        drop_first_char(key).alias("uid"),
        "line",
        json_array_length(document).cast("bigint").alias("entry_count"),
    )
