"""Remove boilerplate lines shared across many sites, such as menus, notices and licence lines.

A line's site count is the number of distinct sites it appears on, so a site that repeats a line on
all its pages counts once. The count is first estimated with a HyperLogLog sketch per line hash.
Sketches have a bounded size and are merged before the shuffle, however common the line is. An exact
distinct count is computed only for lines whose estimate is too close to the threshold to trust.

Lines are delimited by line feeds and compared by a 64-bit hash after trimming spaces, tabs and
carriage returns. Blank lines are never boilerplate, and null sites are not counted.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tweetloom.operators.skew import hot_keys, salted_join
from tweetloom.sources.files import unique_name
from tweetloom.sources.scratch import stash, stash_with_metrics

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    site_col: Column | str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from each document's `text`.

    All rows are preserved, including duplicates. Adds `n_lines` and `n_removed`, replacing any
    existing columns with those names. Remaining lines keep their order and exact bytes. A null text
    stays null and has zero lines; a text that is all boilerplate becomes empty. `doc_id` may be
    null or duplicated. Each sketch has 2 ** `sketch_bits` registers.
    """
    site_hash = when(isnotnull(site_col), xxhash64(site_col)).alias("site")
    exploded = documents.select(
        _document_fingerprint().alias("document"), site_hash, posexplode(_split_lines())
    )
    trimmed_line = btrim("col", lit(" \t\r"))
    lines = stash(
        exploded.filter(trimmed_line != "").select(
            "document",
            "site",
            col("pos").alias("line_no"),
            xxhash64(trimmed_line).alias("line"),
        ),
        "lines",
    )
    removals = _find_boilerplate_lines(lines, min_sites, sketch_bits).groupBy(
        "document"
    )
    return _remove_lines(
        documents, stash(removals.agg(collect_set("line_no").alias("line_nos")), "cuts")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _document_fingerprint() -> Column:
    """Build a join key from the ID and text hash. Matching rows have the same lines to remove."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the rows of `lines` whose line appears on at least `min_sites` distinct sites."""
    margin = max(1.0, min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
        count("*").alias("uses"),
    )
    candidates, metrics = stash_with_metrics(
        estimates.filter(col("sites") >= min_sites - margin),
        "suspect-lines",
        most=F.max("uses"),
    )
    hot_lines = hot_keys(
        candidates, "line", count=F.sum("uses"), at_most=metrics["most"] or 0
    )

    def find_occurrences(line_keys: DataFrame) -> DataFrame:
        return salted_join(
            lines,
            line_keys,
            "line",
            "semi",
            spread=["document", "line_no"],
            hot=hot_lines,
        )

    is_above_margin = col("sites") > min_sites + margin
    borderline = find_occurrences(candidates.filter(~is_above_margin)).groupBy("line")
    confirmed = borderline.agg(count_distinct("site").alias("sites")).filter(
        f"sites >= {min_sites}"
    )
    return find_occurrences(
        candidates.filter(is_above_margin)
        .select("line")
        .union(confirmed.select("line"))
    )


def _remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    key_col, line_nos_col, lines_col = map(
        unique_name, ("document", "line-nos", "lines")
    )
    joined = documents.join(
        removals.toDF(key_col, line_nos_col),
        _document_fingerprint() == col(key_col),
        "left",
    )
    retained_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), line_nos_col
    )
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": when(isnull(line_nos_col), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "n_removed": coalesce(array_size(line_nos_col), lit(0)),
    }
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(key_col, line_nos_col, lines_col)
    )
