"""Tests for streaming jobs across micro-batch boundaries and restarts."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    at,
    make_raw_tweet,
    json_line,
    profile,
    make_word_list,
    write_gzip,
)
from tests.support import assert_same_rows, collect_rows, reference_rows
from tweetloom.ingest.inputs import raw_tweets
from tweetloom.keyed.jobs import bulk_load, keyed_table
from tweetloom.session import run_concurrently
from tweetloom.sources.lines import watch_lines
from tweetloom.sources.tables import read_input_table, watch_deliveries
from tweetloom.stored import read_stored
from tweetloom.streaming import runner
from tweetloom.streaming.event_time import HashtagWindows, ReplySessions, RetweetLags
from tweetloom.streaming.replay import replay_lines, replay_rows
from tweetloom.streaming.tables import (
    DumpIngest,
    KeyedLoad,
    LatestUsers,
    PairScores,
    TextScores,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to a landing file and runs a job on all pending input."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def run_job(job, *rows, **options):
        pq.write_table(
            make_arrow_table("raw_tweets", rows),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        job.start(
            watch_deliveries(spark, str(landing_dir)), **options
        ).awaitTermination()
        return job.result()

    return run_job


def test_replayed_batch_is_applied_exactly_once(spark, tmp_path, feed):
    class FailAfterWriteJob(PairScores):
        def absorb(self, tweets_df, batch_name):
            super().absorb(tweets_df, batch_name)
            raise RuntimeError("stopped")

    job_dir = str(tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(FailAfterWriteJob(spark, job_dir), make_raw_tweet(1, answers="2"))
    duplicate = make_raw_tweet(1, answers="2", arrival_no=8)
    pairs_df = feed(
        PairScores(spark, job_dir), duplicate, make_raw_tweet(9, answers="2")
    )
    assert [row.reply_count for row in pairs_df.collect()] == [2]


def test_result_is_independent_of_batch_boundaries_and_compaction(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACTION_FAN_IN", 2)
    job = ReplySessions(spark, str(tmp_path))
    sessions_df = replay_rows(raw_tweets(spark, odd_dir), job, parts=6)
    assert_same_rows(
        collect_rows(sessions_df), reference_rows(odd_dir, "stream_reply_sessions")
    )
    assert len(job.sessions.batches()) < 6


def test_deduplication_state_expires_only_after_configured_ttl(spark, tmp_path, feed):
    for ttl, expected in (("1 hour", 1), ("1 millisecond", 2)):
        job = PairScores(spark, str(tmp_path / f"job-{expected}"))
        duplicate = make_raw_tweet(expected, answers=ttl)
        for row in (duplicate, make_raw_tweet(99), duplicate):
            pairs_df = feed(job, row, forget_ids_after=ttl)
        assert dict(pairs_df.select("cid", "reply_count").collect())[ttl] == expected


def test_late_reply_merges_two_sessions(spark, tmp_path, feed):
    job = ReplySessions(spark, str(tmp_path / "job"))
    separate_df = feed(
        job,
        make_raw_tweet(1, "a", answers="b"),
        make_raw_tweet(2, "a", answers="b", second=3600),
    )
    assert [row.two_way for row in separate_df.collect()] == [False, False]
    merged_df = feed(
        job, make_raw_tweet(3, "b", answers="a", second=1800, received_at=at(80_000))
    )
    assert merged_df.select("reply_count", "two_way").collect() == [(3, True)]


def test_retweet_matches_original_that_arrives_later(spark, tmp_path, feed):
    job = RetweetLags(spark, str(tmp_path / "job"))
    retweet_fields = {"retweeted_status": {"id_str": "9", "user": profile("a")}}
    retweets = [
        make_raw_tweet(i, "b", second=86399 + i, **retweet_fields) for i in (1, 2)
    ]
    assert feed(job, *retweets).count() == 0
    assert feed(job, make_raw_tweet(9, "a")).collect() == [(1, 9, "b", "a", 86400)]


def test_lateness_is_determined_per_tweet_by_first_delivery(spark, tmp_path, feed):
    job = HashtagWindows(spark, str(tmp_path / "job"))
    future_tweet = make_raw_tweet(1, tags=["future"], second=10**9, received_at=at(0))
    feed(
        job,
        future_tweet,
        make_raw_tweet(2, received_at=at(86401)),
        make_raw_tweet(3, created_at=""),
    )
    hourly_df = feed(
        job, make_raw_tweet(2, arrival_no=4), make_raw_tweet(5, received_at=at(86400))
    )
    assert dict(hourly_df.select("tag", "tweet_count").collect()) == {
        "future": 1,
        "tag": 1,
    }
    assert sorted(row.id for row in job.late.read().collect()) == [2, 3]


def test_invalid_lines_are_quarantined_without_stopping_stream(spark, tmp_path):
    job = DumpIngest(spark, str(tmp_path / "job"))
    # The invalid lines are synthetic test data.
    file_contents = [
        ["oops", "", "{}"],
        [json_line(make_raw_tweet(1, text=text)) for text in ("one", "two")],
    ]
    for i, lines in enumerate(file_contents):
        write_gzip(tmp_path / "in" / f"{i}.json.gz", lines)
        job.start(watch_lines(spark, str(tmp_path / "in"))).awaitTermination()
    assert [row.content for row in job.result().collect()] == ["one"]
    rejects_df = job.rejects.read().select("line", "reason")
    assert sorted(rejects_df.collect()) == [("oops", "malformed"), ("{}", "language")]


def test_keyed_load_orders_writes_by_file_name_not_arrival(spark, tmp_path):
    job = KeyedLoad(spark, str(tmp_path / "job"))
    (tmp_path / "in").mkdir()
    for file_name, content in (
        ("2.csv", '"k<SEP>b"\n"k<SEP>c"\n'),
        ("1.csv", '"k<SEP>a"\nbroken\n'),
    ):
        (tmp_path / "in" / file_name).write_text(content)
        job.start(watch_lines(spark, str(tmp_path / "in"))).awaitTermination()
    assert job.result().select("row_key", "cell_value", "put_count").collect() == [
        ("k", "c", 3)
    ]
    assert [row.line for row in job.rejects.read().collect()] == ["broken"]
    table = keyed_table(spark, job.cells.path)
    assert table.read().first().cell_value == "c"
    with pytest.raises(ValueError, match="belongs to a stream"):
        bulk_load(str(tmp_path / "in"), table, str(tmp_path / "quarantine"))


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    job = KeyedLoad(spark, str(tmp_path / "job"))
    for i in range(3):
        write_gzip(tmp_path / "in" / f"{i}.gz", [f'"k<SEP>{i}"'])
    job.start(watch_lines(spark, str(tmp_path / "in"), max_bytes=1)).awaitTermination()
    assert len(job.cells.batches()) == 3
    assert job.result().select("cell_value", "put_count").collect() == [("2", 3)]


def test_streaming_tables_are_readable_by_path_in_new_session(spark, odd_dir, tmp_path):
    def assert_readable(
        job_class: type, table_name: str, source: str = "raw_tweets", *word_lists
    ) -> None:
        replay = replay_rows if source == "raw_tweets" else replay_lines
        job = job_class(spark, str(tmp_path / table_name), *word_lists)
        expected = collect_rows(
            replay(read_input_table(spark, odd_dir, source), job, parts=2)
        )
        stored_df = read_stored(spark.newSession(), f"{job.folder}/{table_name}")
        assert expected
        assert_same_rows(collect_rows(stored_df), expected)

    cases = [
        (DumpIngest, "tweets", "dump_lines"),
        (KeyedLoad, "cells", "load_lines"),
        (
            TextScores,
            "scores",
            "raw_tweets",
            make_word_list(spark, "the"),
            make_word_list(spark, "cat"),
        ),
        (LatestUsers, "users"),
        (PairScores, "pairs"),
        (HashtagWindows, "hours"),
        (ReplySessions, "sessions"),
        (RetweetLags, "matches"),
    ]
    run_concurrently(spark, *(partial(assert_readable, *case) for case in cases))
