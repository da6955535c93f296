"""Test column expressions on literal values."""

import base64
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import column_of
from tweetloom.functions import encoding, tags, text, times
from tweetloom.functions.arrays import tally
from tweetloom.session import settings


@pytest.fixture
def apply(spark):
    def evaluate(function, *values):
        return column_of(spark.range(1).select(function(*map(lit, values))))[0]

    return evaluate


@pytest.mark.parametrize(
    ("written", "instant"),
    [
        ("Mon Jan 02 15:04:05 +0000 2023", datetime(2023, 1, 2, 15, 4, 5)),
        ("Fri Jan 02 23:30:00 -0530 2023", datetime(2023, 1, 3, 5, 0)),
        ("Thu Feb 29 00:00:00 +0000 2024", datetime(2024, 2, 29)),
        ("Wed Feb 29 00:00:00 +0000 2023", None),
        ("Mon Jan 02 24:00:00 +0000 2023", None),
        ("Mon Jan 2 15:04:05 +0000 2023", None),
        ("Mon Jan 02 15:04:05 +0000 2023\n", None),
        ("2023-01-02T15:04:05Z", None),
        ("", None),
    ],
)
def test_parse_created_at(apply, written, instant):
    assert apply(times.parse_created_at, written) == instant


def test_utc_functions_ignore_session_time_zone(spark, apply):
    def evaluate(function):
        dst_gap_timestamp = "Sun Mar 12 02:30:09 +0000 2023"
        return apply(
            lambda value: function(times.parse_created_at(value)), dst_gap_timestamp
        )

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(times.utc_text) == "2023-03-12 02:30:09"
        assert evaluate(times.utc_hour) == datetime(2023, 3, 12, 2)
        assert evaluate(times.utc_day) == date(2023, 3, 12)
        assert evaluate(times.utc_week) == date(2023, 3, 6)


def test_words_require_a_letter_and_keep_apostrophes_and_hyphens(apply):
    words = apply(text.words, "Top 10 'well-known' 2nd -- naïve #tag_x 3-4")
    assert words == ["Top", "'well-known'", "2nd", "na", "ve", "tag", "x"]


def test_words_exclude_long_digit_sequences(apply):
    assert apply(text.words, "7" * 300_000 + " end") == ["end"]


@pytest.mark.parametrize(
    ("tweet", "classic", "whole"),
    [
        ("see https://t.example/x now", "see https://t.example/x now", "see  now"),
        ("http://blog.example/post/1", "t/1", ""),
        ("ftp://a+(b?\\c\td", "\\c\td", "\td"),
        ("http://.x HTTP://x", "http://.x HTTP://x", "http://.x HTTP://x"),
    ],
)
def test_url_removal(apply, tweet, classic, whole):
    assert apply(text.strip_urls, tweet) == classic
    assert apply(lambda value: text.strip_urls(value, whole=True), tweet) == whole


def test_rot13_rotates_only_ascii_letters(apply):
    assert apply(text.rot13, "Png-42 é") == "Cat-42 é"


@pytest.mark.parametrize(
    ("tweet", "banned", "everywhere", "whole"),
    [
        ("cat concat Cat", ["cat"], "c*t conc*t Cat", "c*t concat Cat"),
        ("ox a c-a-t", ["ox", "a"], "ox a c-a-t", "ox a c-a-t"),
        ("aba ababa", ["aba"], "a*a a*aba", "a*a ababa"),
        ("aba aba ababa", ["aba", "aba"], "a*a a*a a*a*a", "a*a a*a ababa"),
        ("éhorse😀", ["horse"], "éh***e😀", "éh***e😀"),
    ],
)
def test_masks_banned_words(apply, tweet, banned, everywhere, whole):
    assert apply(text.mask_everywhere, tweet, banned) == everywhere
    assert apply(text.mask_whole_tokens, tweet, banned) == whole


def test_tags_are_lowercase_and_non_empty(apply):
    assert apply(tags.tags, ",Été,,ÉTÉ, x,") == ["été", "été", " x"]
    assert apply(tags.distinct_tags, "A,a,b") == ["a", "b"]
    assert apply(tags.tags, "") == []


def test_tally_counts_occurrences(apply):
    counts = apply(tally, ["b", "a", "B", "b"])
    assert [tuple(entry.values()) for entry in counts] == [("B", 1), ("a", 1), ("b", 2)]
    assert apply(lambda value: tally(text.words(value)), "") == []


@pytest.mark.parametrize("value", ["", "a", "é😀\r\n" * 100])
def test_base64_has_no_line_breaks(apply, value):
    assert (
        apply(encoding.base64_line, value) == base64.b64encode(value.encode()).decode()
    )


@pytest.mark.parametrize(
    ("line", "separator", "fields"),
    [
        ("a<SEP><SEP>b<SEP><SEP>", "<SEP>", ["a", "", "b"]),
        ("<SEP>", "<SEP>", []),
        ("", ",", []),
        ("a.|b\\", ".|", ["a", "b\\"]),
        ("a\tb\t", "\t", ["a", "b"]),
        ("a|||", "||", ["a", "|"]),
    ],
)
def test_split_fields(apply, line, separator, fields):
    assert apply(lambda value: encoding.split_fields(value, separator), line) == fields
