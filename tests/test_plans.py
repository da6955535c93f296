"""Tests for interrupting, resuming and rerunning multi-stage jobs."""

from datetime import date

import pytest

from tests.builders import make_raw_tweet, make_raw_df, make_tweets_df, make_word_list
from tests.support import assert_same_rows, column_of, spy_row_counts, collect_rows
from tweetloom.friends.pairs import summarize_pairs
from tweetloom.ingest.users import get_latest_profiles
from tweetloom.operators import ordering
from tweetloom.plans import graph_build, incremental
from tweetloom.plans.graph_build import STAGES, GraphBuild, stages_until

MONDAY = date(2022, 12, 26)
NEXT_MONDAY = date(2023, 1, 2)


def _get_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_resumed_build_reruns_only_incomplete_stages(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [make_raw_tweet(1, "a", answers="b"), make_raw_tweet(2, "b", repeats="c")],
    )

    def make_build():
        return GraphBuild(raw_df, make_word_list(spark), str(tmp_path))

    with pytest.raises(FileNotFoundError, match="tweets_table"):
        make_build().run(["reply_pairs"])
    with pytest.raises(ValueError, match="no_such_stage"):
        make_build().run(["no_such_stage"])

    assert make_build().run(stages_until("user_hashtags")) == list(STAGES[:5])
    mtimes_before = _get_file_mtimes(tmp_path / "tweets_table")
    next(tmp_path.glob("reply_pairs/*/_SUCCESS")).unlink()

    assert make_build().run() == ["reply_pairs", *STAGES[5:]]
    assert make_build().run() == []
    assert _get_file_mtimes(tmp_path / "tweets_table") == mtimes_before
    assert dict(make_build().row_counts().collect()) == dict(
        zip(STAGES, [2, 3, 1, 1, 2, 2, 3, 3, 3])
    )
    assert make_build().run(["tweets_table", "contact_cells"]) == ["contact_cells"]
    assert make_build().output("contact_cells").count() == 8


def test_build_deduplicates_without_shuffling_or_copying_all_tweets(
    spark, monkeypatch, tmp_path
):
    top_per_key_counts = spy_row_counts(monkeypatch, ordering, "top_per_key")
    stash_counts = spy_row_counts(monkeypatch, graph_build, "stash")
    rows = [make_raw_tweet(i, "a", answers="b") for i in range(200)]
    rows += [rows[5], make_raw_tweet(9, "a", text="later copy", arrival_no=500)]
    rows.append(make_raw_tweet(11, "a", text=None, arrival_no=-1))
    build = GraphBuild(make_raw_df(spark, rows), make_word_list(spark), str(tmp_path))
    build.run()
    assert column_of(build.output("tweets_table").select("content")) == ["hello"] * 200
    assert column_of(build.output("reply_pairs").select("count")) == [200]
    assert sorted(column_of(build.output("keyed_table"))) == ["a", "b"]
    # The counts cover the two duplicated tweets, the author's profile, and their single interest.
    assert (top_per_key_counts, stash_counts) == ([2, 1], [1])


def test_incremental_load_writes_only_partitions_with_new_tweets(spark, tmp_path):
    table = incremental.DailyTweets(spark, str(tmp_path / "tweets"))
    table.load(
        make_raw_df(spark, [make_raw_tweet(1), make_raw_tweet(2, second=86400)]), MONDAY
    )
    mtimes_before = _get_file_mtimes(tmp_path / "tweets" / "created_day=2022-12-26")

    next_batch = [
        make_raw_tweet(1, text="copy", second=9 * 86400),
        make_raw_tweet(3, second=86401),
    ]
    next_batch.append(make_raw_tweet(4, created_at="unreadable"))
    for _ in range(2):
        table.load(make_raw_df(spark, next_batch), NEXT_MONDAY)
        assert sorted(
            table.read().select("id", "created_day", "load_week").collect()
        ) == [
            (1, date(2022, 12, 26), MONDAY),
            (2, date(2022, 12, 27), MONDAY),
            (3, date(2022, 12, 27), NEXT_MONDAY),
            (4, None, NEXT_MONDAY),
        ]
    assert (
        mtimes_before
        and _get_file_mtimes(tmp_path / "tweets" / "created_day=2022-12-26")
        == mtimes_before
    )


def test_retry_completes_load_interrupted_between_partitions(spark, tmp_path):
    raw_df = make_raw_df(spark, [make_raw_tweet(1), make_raw_tweet(2, second=86400)])
    table = incremental.DailyTweets(spark, str(tmp_path))
    table.load(raw_df, MONDAY)
    (staging_dir,) = (tmp_path / "_staging").iterdir()
    (tmp_path / "created_day=2022-12-27").rename(staging_dir / "created_day=2022-12-27")
    assert table.read().count() == 1

    table.load(raw_df, MONDAY)
    assert sorted(row.id for row in table.read().collect()) == [1, 2]


def test_user_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = incremental.open_users_table(spark, str(tmp_path))
    incremental.merge_users(
        table, get_latest_profiles(make_raw_df(spark, [make_raw_tweet(1)])), "first"
    )
    rows_before = collect_rows(table.read())

    updates_df = get_latest_profiles(make_raw_df(spark, [make_raw_tweet(2, second=5)]))
    failing_df = updates_df.selectExpr(
        "* EXCEPT (description)", "string(raise_error('lost')) description"
    )
    with pytest.raises(Exception, match="lost"):
        incremental.merge_users(table, failing_df, "second")
    assert collect_rows(table.read()) == rows_before

    for batch_name, expected_action in (("second", "updated"), ("again", "kept")):
        merged_df = table.outcome(
            incremental.merge_users(table, updates_df, batch_name).version
        )
        assert merged_df.select("tweet_id_str", "action").collect() == [
            ("2", expected_action)
        ]


def test_incremental_pair_merge_matches_full_rebuild(spark, tmp_path):
    old_rows = [
        make_raw_tweet(5, "a", "five", second=9, answers="b", id_str="50"),
        make_raw_tweet(6, repeats="c"),
    ]
    new_rows = [
        make_raw_tweet(7, "b", "seven", second=9, answers="a"),
        make_raw_tweet(8, "b", "late", answers="a"),
    ]
    table = incremental.open_pairs_table(spark, str(tmp_path))
    for batch_name, rows in (("old", old_rows), ("new", new_rows), ("new", new_rows)):
        incremental.merge_pairs(table, make_tweets_df(spark, rows), batch_name)

    def collect_normalized(df):
        return [
            row | {"tw_list": sorted(row["tw_list"].split(":::"))}
            for row in collect_rows(df)
        ]

    merged_rows = collect_normalized(table.read())
    assert_same_rows(
        merged_rows,
        collect_normalized(summarize_pairs(make_tweets_df(spark, old_rows + new_rows))),
    )
    assert {row["tweet"] for row in merged_rows} == {"five", "hello"}
