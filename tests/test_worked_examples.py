"""Tests that compare query results on seven synthetic tweets with hand-computed values.

"a" and "b" reply to each other and both retweet "c". "c" replies to "d", who never tweets.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from math import log

import pytest

from tests.builders import at, make_raw_tweet, profile, write_inputs
from tests.support import assert_same_rows, collect_rows
from tweetloom.catalog import get_all_queries

DAY = 86_400
FIRST = at(0).date()
SECOND = at(0).date() + timedelta(days=1)


def _author_fields(author: str, followers_count: int = 1) -> dict:
    user = {"id": "abc".index(author) + 1, **profile(author, author.upper())}
    return {"author": author, "user": user | {"followers_count": followers_count}}


def _naive_timestamp(offset_seconds: int) -> datetime:
    return at(offset_seconds).replace(tzinfo=None)


RETWEET_OF_C = {"retweeted_status": {"id_str": "3", "user": profile("c", "C")}}
FIRST_TWEET = make_raw_tweet(
    1, text="the cat concat", tags=["X", "x", "pop"], answers="b", **_author_fields("a")
)
RAW_TWEETS = [
    FIRST_TWEET,
    FIRST_TWEET,
    FIRST_TWEET | {"arrival_no": 20, "received_at": at(9), "favorite_count": None},
    make_raw_tweet(
        2,
        text="Cat sun sun",
        tags=["x", "pop"],
        second=10,
        answers="a",
        **_author_fields("b", 8),
    ),
    make_raw_tweet(
        3,
        text="sun",
        tags=["y"],
        second=20,
        answers="d",
        received_at=at(7220),
        **_author_fields("c"),
    ),
    make_raw_tweet(
        4, text="sun", tags=["y"], second=DAY, **RETWEET_OF_C, **_author_fields("a")
    ),
    make_raw_tweet(
        5,
        text="sun",
        tags=["y"],
        second=DAY + 5,
        retweet_count=None,
        **RETWEET_OF_C,
        **_author_fields("b"),
    ),
    make_raw_tweet(
        6,
        text="",
        tags=["z"],
        second=DAY + 9,
        received_at=at(DAY),
        **_author_fields("c"),
    ),
    make_raw_tweet(7, text="moon", tags=[], second=30, **_author_fields("c")),
    make_raw_tweet(8, text=None, lang="de"),
]

START = int(at(0).timestamp())
RANGES = [
    (1, START, START + 20, 1, 2),
    (2, START + 20, START + 2 * DAY, 2, 3),
    (3, START, 0, 1, 3),
]
SEARCHES = [
    (1, "a", "both", "sun", "Y"),
    (2, "a", "reply", "cat", None),
    (3, "e", "both", "", ""),
]
CELLS = [("a", "cf", "data", at(1), "old"), ("a", "cf", "data", at(2), "")]
CELLS += [("e", "cf", "note", at(3), "")]

# The impact scores of tweets 1 to 7 are 2 * 3, 3 * 10, 3, 3, null, 0 and 3.
EXPECTED = {
    "tweets_table_fixed": ("id", [(1,), (2,), (3,), (4,), (5,)]),
    "tweet_rejects": ("arrival_no reason", [(7, "hashtags"), (8, "language")]),
    "repeated_tweet_audit": (
        "*",
        [(1, 3, 2, _naive_timestamp(0), _naive_timestamp(9), False, True)],
    ),
    "delivery_delays": (
        "*",
        [(FIRST, 3, 0, 0, 1, 0, 0, 7200.0), (SECOND, 3, 0, 1, 0, 0, 0, 0.0)],
    ),
    "hashtag_matches": (
        "*",
        [("a", "b", "x", 2, 1), *((*pair, "y", 1, 1) for pair in ("ab", "ac", "bc"))],
    ),
    "adjacency_parallel_lists": (
        "*",
        [
            ("a", ["b", "c"], [2, 1], ["Cat sun sun", None], [None, "sun"]),
            ("b", ["a", "c"], [2, 1], ["Cat sun sun", None], [None, "sun"]),
            (
                "c",
                ["a", "b", "d"],
                [1, 1, 1],
                [None, None, "sun"],
                ["sun", "sun", None],
            ),
            ("d", ["c"], [1], ["sun"], [None]),
        ],
    ),
    "top_contacts": (
        "uid rank cid score screen_name",
        [
            *(("a", 1, "b", log(5), "B"), ("a", 2, "c", log(2), "C")),
            *(("b", 1, "a", log(5), "A"), ("b", 2, "c", log(2), "C")),
            *(
                ("c", 1, "d", log(3), None),
                ("c", 2, "a", log(2), "A"),
                ("c", 3, "b", log(2), "B"),
            ),
            ("d", 1, "c", log(3), "C"),
        ],
    ),
    "contact_search": (
        "*",
        [
            (1, 1, "c", 1, 1, log(2)),
            (1, 2, "b", 1, 0, log(5)),
            (2, 1, "b", 1, 0, log(5)),
        ],
    ),
    "keyed_batch_lookup": (
        "*",
        [
            (1, "a", True, _naive_timestamp(2), ""),
            (2, "a", True, _naive_timestamp(2), ""),
            (3, "e", False, None, None),
        ],
    ),
    "scoring_rule_changes": (
        "*",
        [
            (1, False, 6.0, 6.0, "the c*t conc*t", "the c*t concat"),
            (6, True, 0.0, None, "", None),
        ],
    ),
    "tweet_tfidf": (
        "*",
        [
            *(
                (1, "cat", 1, 1, log(7)),
                (1, "concat", 1, 1, log(7)),
                (2, "Cat", 1, 1, log(7)),
            ),
            *((2, "sun", 2, 4, 2 * log(7 / 4)), (7, "moon", 1, 1, log(7))),
            *((tweet_id, "sun", 1, 4, log(7 / 4)) for tweet_id in (3, 4, 5)),
        ],
    ),
    "range_tfidf": (
        "*",
        [
            *((1, word, 1, 1, log(2)) for word in ("cat", "concat", "Cat")),
            (1, "sun", 2, 1, 2 * log(2)),
            *((2, "sun", 2, 2, 2 * log(4 / 2)), (2, "moon", 1, 1, log(4))),
        ],
    ),
    "range_top_tweets": (
        "*",
        [
            *((1, 1, 2, 30.0, "C*t sun sun"), (1, 2, 1, 6.0, "the c*t conc*t")),
            *((2, 1, 7, 3.0, "moon"), (2, 2, 3, 3.0, "sun"), (2, 3, 6, 0.0, "")),
        ],
    ),
    "author_impact_ranking": (
        "*",
        [(2, 2, 30.0, 1, 2), (1, 2, 9.0, 2, 1), (3, 3, 6.0, 3, 7)],
    ),
    "banned_word_report": ("*", [(FIRST, "cat", 2, 2, 2)]),
    "approx_frequent_words": (
        "*",
        [("cat", 2), ("concat", 1), ("sun", 5), ("moon", 1)],
    ),
    "hashtag_daily_trends": (
        "*",
        [
            *((FIRST, 1, "pop", 2, 0), (FIRST, 2, "x", 2, 0), (FIRST, 3, "y", 1, 0)),
            *((SECOND, 1, "y", 2, 1), (SECOND, 2, "z", 1, 0)),
        ],
    ),
    "user_activity": (
        "*",
        [
            *(("a", 2, 1, 1, 1, 0, 2, True), ("b", 2, 1, 1, 1, 0, 2, True)),
            *(("c", 2, 1, 0, 0, 2, 3, True), ("d", 0, 0, 0, 1, 0, 1, False)),
        ],
    ),
    "retweet_cascades": (
        "*",
        [
            (
                "3",
                "c",
                2,
                2,
                _naive_timestamp(DAY),
                _naive_timestamp(DAY),
                _naive_timestamp(DAY + 5),
                True,
            )
        ],
    ),
    "shared_contacts": (
        "*",
        [
            *(("a", "b", 2, 2, 1, 1.0), ("a", "c", 2, 3, 1, 0.5)),
            *(("b", "c", 2, 3, 1, 0.5), ("c", "d", 3, 1, 0, 0.0)),
        ],
    ),
}


def _rows(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    tables = {
        "raw_tweets": RAW_TWEETS,
        "range_requests": _rows(
            "request_id time_start time_end uid_start uid_end", RANGES
        ),
        "contact_requests": _rows(
            "request_id user_id_str kind phrase hashtag", SEARCHES * 2
        ),
        "stored_cells": _rows("row_key family qualifier written_at cell_value", CELLS),
        "stop_words": [{"entry": "the"}],
        "banned_words": [{"entry": "png"}],
        "popular_hashtags": [{"entry": "pop"}],
    }
    data_dir = write_inputs(tmp_path_factory.mktemp("worked"), tables)
    queries = get_all_queries()

    def run_query(name: str) -> list[dict]:
        return collect_rows(
            queries[name](spark, data_dir).select(*EXPECTED[name][0].split())
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    actual = results[name].result()
    assert_same_rows(actual, _rows(" ".join(actual[0]), EXPECTED[name][1]))
