"""Tests for cross-site boilerplate removal."""

import pytest
from pyspark.sql.functions import col, concat_ws, when

from tests.llm.support import (
    TEXT_WITH_SOURCE_SCHEMA,
    make_df,
    reference_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tweetloom.llm import queries
from tweetloom.llm.boilerplate import remove_boilerplate


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = reference_rows(sample_dir, "texts_without_boilerplate")
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(
        collect_rows(queries.texts_without_boilerplate(spark, sample_dir)), expected
    )


def test_handles_edge_cases(spark, strained):
    long_text = "\n".join(f"line {i}\nmenu" for i in range(30_000))
    cases = [
        ((1, "menu\nown\n\nhouse style", "a"), ("own\n\nhouse style", 4, 1)),
        ((2, " menu\t\r\nMenu\n\nhouse style", "a"), ("Menu\n\nhouse style", 4, 1)),
        ((3, "house style\npair", "a"), ("house style\npair", 2, 0)),
        ((4, "menu\n\npair\n", "b"), ("\npair\n", 4, 1)),
        ((5, "menu\nmenu", "c"), ("", 2, 2)),
        ((5, "menu\nmenu", "c"), ("", 2, 2)),
        ((5, "other\n\nmenu", "c"), ("other\n", 3, 1)),
        ((None, "pair\nmenu", None), ("pair", 2, 1)),
        ((6, None, "d"), (None, 0, 0)),
        ((7, "", "d"), ("", 1, 0)),
        ((8, long_text, "d"), (long_text.replace("\nmenu", ""), 60_000, 30_000)),
    ]
    cleaned = remove_boilerplate(
        with_conflicting_columns(
            make_df(spark, [row for row, _ in cases], TEXT_WITH_SOURCE_SCHEMA)
        ),
        3,
    )
    actual = cleaned.select("doc_id", "text", "n_lines", "n_removed", "line").collect()
    expected = [(row[0], *result, "own") for row, result in cases]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_threshold_is_exact_despite_sketch_error(spark, sketch_bits):
    site_counts = [20, *range(290, 311), 2000]
    lines = [
        when(col("id") < n_sites, f"on {n_sites} sites") for n_sites in site_counts
    ]
    pages = spark.range(2000).select(
        col("id").alias("doc_id"), concat_ws("\n", *lines).alias("text")
    )
    cleaned = remove_boilerplate(pages, 300, col("doc_id"), sketch_bits)
    remaining_lines = cleaned.filter("doc_id = 0").first().text.split("\n")
    assert remaining_lines == [
        f"on {n_sites} sites" for n_sites in site_counts if n_sites < 300
    ]


def test_handles_empty_input(spark):
    assert (
        remove_boilerplate(make_df(spark, [], TEXT_WITH_SOURCE_SCHEMA)).collect() == []
    )
