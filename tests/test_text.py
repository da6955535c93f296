"""Tests for text scoring, impact quantiles and score validation."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_raw_tweet, make_raw_df, make_word_list
from tests.support import assert_same_rows, collect_rows, reference_rows
from tweetloom.operators.word_list import WordList
from tweetloom.sources.tables import read_input_table
from tweetloom.sources.word_lists import parse_list_entries
from tweetloom.text import jobs, queries
from tweetloom.text.inputs import english_texts
from tweetloom.text.scoring import AUDIENCE_COLUMNS, score_table, select_scoring_columns
from tweetloom.text.statistics import daily_impact_quantiles
from tweetloom.text.validation import ValidationSummary, sample_score_comparisons


def test_scores_match_hand_computed_values(spark):
    rows = [
        make_raw_tweet(1, text="The cat likes concat http://xyz.io"),
        make_raw_tweet(2, text="the THE"),
        make_raw_tweet(3, text="the", favorite_count=None),
        make_raw_tweet(
            4, text="big big", favorite_count=2**63 - 1, retweet_count=2**63 - 1
        ),
    ]
    word_lists = make_word_list(spark, "the"), make_word_list(spark, "cat")
    scored_rows = (
        score_table(select_scoring_columns(make_raw_df(spark, rows)), *word_lists)
        .orderBy("id")
        .collect()
    )
    assert [row.impact_score for row in scored_rows] == [9.0, 0.0, None, 2.0**65]
    assert scored_rows[0].censored == "The c*t likes conc*t http://xyz.io"
    assert set(json.loads(scored_rows[0].freqmap)) == {
        "cat",
        "likes",
        "concat",
        "http",
        "xyz",
        "io",
    }
    assert [row.freqmap for row in scored_rows[2:]] == ["{}", '{"big":2}']


def test_scores_match_reference_when_word_lists_exceed_inline_limit(
    spark, odd_dir, strained
):
    word_lists = (
        WordList(
            parse_list_entries(read_input_table(spark, odd_dir, name), name),
            max_inline=0,
        )
        for name in ("stop_words", "banned_words")
    )
    scores_df = score_table(english_texts(spark, odd_dir), *word_lists)
    assert_same_rows(collect_rows(scores_df), reference_rows(odd_dir, "text_scores"))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    scores_by_day = defaultdict(list)
    for row in reference_rows(data_dir, "text_scores"):
        if row["epochtime"] is not None and row["impact_score"] is not None:
            scores_by_day[datetime.fromtimestamp(row["epochtime"], UTC).date()].append(
                row["impact_score"]
            )
    actual = collect_rows(queries.approx_impact_quantiles(spark, data_dir))
    assert {row["day"]: row["tweet_count"] for row in actual} == {
        d: len(s) for d, s in scores_by_day.items()
    }
    for row in actual:
        scores = sorted(scores_by_day[row["day"]])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(scores, row[column]) + 1,
                bisect_right(scores, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(scores)) for rank in ranks)
                <= 0.001 * len(scores) + 1
            )


def test_approx_quantiles_are_within_error_bound_for_high_volume_day(spark):
    row_count = 2_000_003
    scores_df = spark.range(row_count, numPartitions=40).select(
        (col("id") * 7919 % row_count).cast("double").alias("impact_score"),
        *(lit(0).alias(column) for column in ("epochtime", *AUDIENCE_COLUMNS)),
    )
    (row,) = daily_impact_quantiles(scores_df).collect()
    expected = [0.5 * row_count, 0.9 * row_count, 0.99 * row_count]
    assert [row.p50, row.p90, row.p99] == pytest.approx(expected, abs=row_count / 1000)


def test_validation_counts_each_status(spark, tmp_path):
    scores = [(1, 9.0), (2, None), (3, 1.0), (4, None), (5, 2.0)]
    spark.createDataFrame(scores, ["id", "impact_score"]).write.parquet(
        str(tmp_path / "scores")
    )
    reference_scores = [
        ("1", "9"),
        ("2", None),
        ("3", "1.5"),
        ("4", "0"),
        ("6", "1"),
        ("x", "1"),
    ]
    lines = (
        json.dumps({"tweet_id": tweet_id, "impactScore": score})
        for tweet_id, score in reference_scores
    )
    (tmp_path / "answers").write_text("\n".join(lines))
    _, summary = jobs.validate(
        spark, *(str(tmp_path / name) for name in ("scores", "answers", "out"))
    )
    assert summary == ValidationSummary(match=2, differs=2, no_answer=1, no_score=2)
    assert not summary.passed
    assert ValidationSummary(match=2, differs=0, no_answer=5, no_score=0).passed


def test_score_sampling_is_uniform_and_deterministic(spark):
    scores_df = spark.range(3).withColumn("impact_score", col("id") * 2.0)
    id_str = col("id").cast("string")
    reference_df = spark.range(4).select(
        id_str.alias("tweet_id"), id_str.alias("impactScore")
    )

    def sample(df, **options):
        return sorted(sample_score_comparisons(scores_df, df, **options).collect())

    sampled_rows = sample(reference_df, draws=200)
    assert [row.draw_no for row in sampled_rows] == list(range(1, 201))
    sample_counts = Counter(row[1:] for row in sampled_rows)
    assert set(sample_counts) == {
        (0, 0.0, 0.0),
        (1, 2.0, 1.0),
        (2, 4.0, 2.0),
        (3, None, 3.0),
    }
    assert min(sample_counts.values()) > 30
    assert (
        sample(reference_df, seed=5)
        == sample(reference_df.repartition(3), seed=5)
        != sample(reference_df, seed=6)
    )
    assert sample(reference_df.limit(0)) == []
