"""End-to-end tests for the CLI."""

import json
import sys
from types import SimpleNamespace

import pytest

from tests.builders import make_raw_tweet, json_line, write_gzip, write_inputs
from tests.support import assert_same_rows, column_of, collect_rows
from tweetloom.cli import main
from tweetloom.keyed.external import dry_run
from tweetloom.keyed.jobs import keyed_table
from tweetloom.plans.deletions import GraphTables
from tweetloom.plans.incremental import DailyTweets, open_pairs_table, open_users_table
from tweetloom.sources.batches import BatchTable
from tweetloom.stored import read_stored
from tweetloom.streaming.tables import DumpIngest, KeyedLoad, LatestUsers


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands `@` to the test's temp directory."""
    rows = [
        make_raw_tweet(1, "a", "the cat", answers="b"),
        make_raw_tweet(2, "b", repeats="c"),
    ]
    write_gzip(tmp_path / "dump" / "part.json.gz", map(json_line, rows))
    for name, entry in (("popular", "pop"), ("stop", "the"), ("banned", "png")):
        (tmp_path / name).write_text(f"{entry}\n")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_individual_commands_match_full_build(spark, tmp_path, run):
    for command in (
        "build @dump @graph --popular @popular",
        "ingest @dump @clean",
        "pairs reply @clean/tweets @replies",
        "pairs retweet @clean/tweets @retweets",
        "user-hashtags @clean/tweets @hashtags",
        "friends @replies @retweets @hashtags @friends --popular @popular",
        "friends @replies @retweets @hashtags @encoded --popular @popular --form base64",
        "documents @friends @documents",
        "documents @friends @pages --page-size 1",
        "export @documents @lines @aside",
        "load @lines @keyed @rejects",
    ):
        assert run(command) == 0
    build_rows, stepwise_rows = (
        collect_rows(keyed_table(spark, str(tmp_path / path)).read())
        for path in ("graph/keyed_table", "keyed")
    )
    assert len(build_rows) == 3
    assert "abs_latest64" in spark.read.parquet(str(tmp_path / "encoded")).columns
    assert spark.read.parquet(str(tmp_path / "pages")).count() == 4
    assert_same_rows(stepwise_rows, build_rows)


def test_commands_on_stored_tweets_table(spark, tmp_path, run):
    for command in (
        "ingest @dump @clean --drop-empty",
        "cells @clean/tweets @cells --popular @popular",
        "popular-list @clean/tweets @list --popular @popular --count 5",
        *["merge-users @clean/users @users --name monday"] * 2,
        *["merge-pairs @clean/tweets @pairs --name monday"] * 2,
    ):
        assert run(command) == 0
    assert keyed_table(spark, str(tmp_path / "cells")).read().count() == 8
    assert spark.read.text(str(tmp_path / "list")).collect() == [("tag",)]
    assert open_users_table(spark, str(tmp_path / "users")).read().count() == 3
    assert column_of(
        open_pairs_table(spark, str(tmp_path / "pairs")).read().select("count")
    ) == [1, 1]


def test_failures_return_nonzero_exit_code(run):
    assert run("users @dump @users") == 0
    assert run("users @dump @users") == 1
    assert run("users @dump @users --overwrite") == 0
    assert run("tweets @nowhere @tweets") == 1
    assert run("load @nowhere/*.csv @keyed @rejects") == 1
    assert run("query no_such_query @") == 1


@pytest.mark.parametrize(("expected_score", "exit_code"), [("3.0", 0), ("4.0", 1)])
def test_scoring_and_validation(tmp_path, run, capsys, expected_score, exit_code):
    (tmp_path / "answers").write_text(
        json.dumps({"tweet_id": "1", "impactScore": expected_score})
    )
    assert run("score @dump @scores --stop-words @stop --banned-words @banned") == 0
    assert run("validate @scores @answers @comparison --spot-checks 3") == exit_code
    assert capsys.readouterr().out.count(f"{expected_score}|\n") == 3


def test_queries_and_streams_run_by_name(spark, tmp_path, run, capsys):
    write_inputs(tmp_path, {"raw_tweets": [make_raw_tweet(1)]})
    assert run("query user_activity @ --output @activity") == 0
    assert spark.read.parquet(str(tmp_path / "activity")).count() == 1
    assert run("stream users @raw*.parquet @live") == 0
    assert LatestUsers(spark, str(tmp_path / "live")).result().count() == 1
    assert run("stream-ingest @dump @landed") == 0
    assert DumpIngest(spark, str(tmp_path / "landed")).result().count() == 2
    assert (
        run(
            "stream-scores @raw*.parquet @scored --stop-words @stop --banned-words @banned"
        )
        == 0
    )
    assert BatchTable(spark, str(tmp_path / "scored" / "scores")).read().count() == 1
    write_gzip(tmp_path / "lines" / "part.gz", ['"key<SEP>value"'])
    assert run("stream-load @lines @loaded") == 0
    assert (
        KeyedLoad(spark, str(tmp_path / "loaded")).result().first().cell_value
        == "value"
    )
    assert run("read @loaded/cells --output @copy") == 0
    assert spark.read.parquet(str(tmp_path / "copy")).first().cell_value == "value"
    assert run("merge-tweets @raw_tweets.parquet @daily") == 0
    assert DailyTweets(spark, str(tmp_path / "daily")).read().count() == 1
    assert run("list") == 0
    assert "friend_table" in capsys.readouterr().out


def test_range_queries_use_stored_scores(spark, tmp_path, run):
    request = {
        "request_id": 1,
        "time_start": 0,
        "time_end": 2**40,
        "uid_start": 1,
        "uid_end": 1,
    }
    write_inputs(tmp_path, {"range_requests": [request]})
    assert (
        run(
            "score @dump @scores --stop-words @stop --banned-words @banned --with-authors"
        )
        == 0
    )
    for query_type, column, expected in (
        ("words", "word", {"cat", "hello"}),
        ("tweets", "censored", {"the c*t", "hello"}),
        ("topics", "item", {"cat", "the c*t", "hello"}),
    ):
        assert (
            run(f"ranges {query_type} @scores @range_requests.parquet @{query_type}")
            == 0
        )
        assert (
            set(
                column_of(spark.read.parquet(str(tmp_path / query_type)).select(column))
            )
            == expected
        )


def test_send_succeeds_only_if_external_store_accepts_load(tmp_path, run, monkeypatch):
    def raise_connection_error(table_name: str):
        raise ConnectionError(table_name)

    monkeypatch.setitem(
        sys.modules,
        "stores",
        SimpleNamespace(taking=dry_run(), refusing=raise_connection_error),
    )
    write_gzip(tmp_path / "lines" / "part.gz", ['"key<SEP>value"', "broken"])
    assert run("send @lines/*.gz ft @rejects --client stores:refusing") == 1
    assert run("send @lines/*.gz ft @rejects --client stores:taking") == 0


def test_interrupted_deletions_complete_on_next_run(spark, tmp_path, run, monkeypatch):
    def simulate_failure(*_):
        raise ValueError("stopped")

    # Synthetic deletion notice.
    write_gzip(tmp_path / "notices" / "part.gz", ['{"delete": {"status": {"id": 1}}}'])
    stages = "tweets_table,reply_pairs,retweet_pairs,user_hashtags,friend_table"
    assert run(f"build @dump @graph --popular @popular --stages {stages}") == 0
    with monkeypatch.context() as patch:
        patch.setattr(GraphTables, "_friends", simulate_failure)
        assert run("delete @notices @graph --popular @popular --name first") == 1
    assert run("delete @notices @graph --popular @popular --name second") == 0
    tables = (
        read_stored(spark, f"{tmp_path}/graph/{stage}") for stage in stages.split(",")
    )
    assert list(map(column_of, tables)) == [[2], [], ["b"], ["b"], ["b"]]


@pytest.mark.parametrize(
    ("line", "kept"),
    [
        ("topics @dump @out --stop-words @stop", "leading_words"),
        ("audiences @tweets @out --popular @popular", "leading_tags"),
        ("recommend @tweets @out --popular @popular --cut 2030-01-01", "report"),
        ("forecast-returns @tweets @out --cut 2030-01-01", "report"),
        ("forecast-retweets @dump @out", "report"),
    ],
)
def test_model_commands_persist_outputs(tmp_path, run, line, kept):
    assert run("tweets @dump @tweets") == run(line) == 0
    assert all(
        (tmp_path / "out" / name / "_SUCCESS").exists() for name in ("result", kept)
    )
