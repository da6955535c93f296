"""Tests for tweet cleaning, user profiles and JSON dump ingestion."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tests.builders import (
    at,
    make_raw_tweet,
    json_line,
    profile,
    make_raw_df,
    write_gzip,
    write_inputs,
)
from tests.support import assert_same_rows, connect, collect_rows, reference_rows
from tweetloom.ingest import queries
from tweetloom.ingest.cleaning import flatten, deduplicate_tweets
from tweetloom.ingest.dump import parse_lines
from tweetloom.ingest.jobs import ingest_dump, scan_dump
from tweetloom.ingest.users import get_latest_profiles, build_profile_versions
from tweetloom.plans.queries import tweet_deletions_apply, users_upsert
from tweetloom.schemas import INPUT_TABLES, TWEET
from tweetloom.streaming.queries import stream_dump_ingest
from tweetloom.text.queries import topic_requests_from_store


def _parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _coerce_to_type(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StringType):
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if (
        isinstance(data_type, LongType)
        and type(value) is int
        and -(2**63) <= value < 2**63
    ):
        return value
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_coerce_to_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    raise TypeError


def _read_dump_lines(data_dir: str) -> list[tuple[int, str]]:
    return connect(data_dir).sql("SELECT line_no, line FROM dump_lines").fetchall()


def _reference_scan(data_dir: str) -> list[dict]:
    schema = StructType.fromDDL(TWEET)
    rows = []
    for line_no, line in _read_dump_lines(data_dir):
        try:
            record = _coerce_to_type(_parse_json_object(line), schema)
        except TypeError:
            record = None
        if line.strip(" \t"):
            fields = record or _coerce_to_type({}, schema)
            rows.append({"line_no": line_no, "malformed": not record, **fields})
    return rows


def _write_as_raw_tweets(records: list[dict], data_dir: str, output_dir: Path) -> str:
    other_tables = INPUT_TABLES.keys() - {"raw_tweets"}
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in other_tables
    }
    rows = [dict(row, arrival_no=row["line_no"], received_at=at(0)) for row in records]
    return write_inputs(output_dir, tables | {"raw_tweets": rows})


@pytest.fixture
def dump_as_deliveries(spark, data_dir, tmp_path) -> str:
    """Input directory whose `raw_tweets` table holds the dump records parsed in pure Python."""
    return _write_as_raw_tweets(_reference_scan(data_dir), data_dir, tmp_path)


def test_dump_scan_matches_reference_parser(spark, data_dir):
    assert_same_rows(
        collect_rows(queries.dump_scan(spark, data_dir)), _reference_scan(data_dir)
    )


@pytest.mark.parametrize("query", [queries.dump_ingest, stream_dump_ingest])
def test_dump_ingest_produces_tweets_table(spark, data_dir, dump_as_deliveries, query):
    expected = reference_rows(dump_as_deliveries, "tweets_table")
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


def test_users_upsert_updates_only_older_profiles(spark, data_dir, dump_as_deliveries):
    merged = {
        row["user_id_str"]: row | {"action": "kept"}
        for row in reference_rows(data_dir, "users_table")
    }
    for row in reference_rows(dump_as_deliveries, "users_table"):
        existing = merged.get(row["user_id_str"])
        if not existing or (
            row["ts"] and (not existing["ts"] or row["ts"] > existing["ts"])
        ):
            merged[row["user_id_str"]] = row | {
                "action": "updated" if existing else "inserted"
            }
    merged.pop(None, None)
    assert_same_rows(collect_rows(users_upsert(spark, data_dir)), list(merged.values()))


def test_numbers_in_string_fields_preserve_formatting(spark):
    numbers = [
        "1.50",
        "1e3",
        "12345678901234567890.5",
        "-1E+400",
        '[0.10,{"a":2e0},"1.50"]',
        "7",
    ]
    template = '{"id": 5, "lang": "2.50 \\"", "entities": {"hashtags": [{"text": %s}]}, "geo": 1.5}'
    lines = spark.createDataFrame(
        [(template % number,) for number in numbers], ["line"]
    )
    parsed = parse_lines(lines).select("id", "lang", "entities.hashtags.text")
    assert parsed.collect() == [(5, '2.50 "', [number]) for number in numbers]


def test_negative_zero_preserves_sign_only_in_string_fields(spark):
    lines = [
        '{"id": -0, "lang": -0 , "text": "[1-0, -0]", "geo": 1e-0}',
        '{"id": -10, "lang": 0, "text": [-0,-0.0,1e-0,0]}',
    ]
    parsed = parse_lines(spark.createDataFrame([(line,) for line in lines], ["line"]))
    assert parsed.select("id", "lang", "text").collect() == [
        (0, "-0", "[1-0, -0]"),
        (-10, "0", "[-0,-0.0,1e-0,0]"),
    ]


def test_topic_requests_are_served_from_scored_dump(
    spark, data_dir, dump_as_deliveries
):
    def run_reference(name: str) -> list[dict]:
        return reference_rows(dump_as_deliveries, name)

    words, in_range, counts = map(
        run_reference, ("range_tfidf", "tweets_in_range", "topic_word_counts")
    )
    censored = {row["id"]: row["censored"] for row in run_reference("text_scores")}
    expected = []
    for request_id in {row["request_id"] for row in words}:
        request_words = (row for row in words if row["request_id"] == request_id)
        top_words = sorted(
            request_words, key=lambda row: (-round(row["score"], 6), row["word"])
        )[:10]
        matching_ids = {
            row["id"]
            for row in counts
            if any(row["word"] == top["word"] for top in top_words)
        }
        scored_tweets = [
            (row["impact_score"], row["id"])
            for row in in_range
            if row["request_id"] == request_id and row["id"] in matching_ids
            if row["impact_score"] is not None
        ]
        for rank, row in enumerate(top_words, 1):
            expected.append((request_id, "word", rank, None, row["word"], row["score"]))
        for rank, (score, tweet_id) in enumerate(
            sorted(scored_tweets, reverse=True)[:10], 1
        ):
            expected.append(
                (request_id, "tweet", rank, tweet_id, censored[tweet_id], score)
            )
    actual = topic_requests_from_store(spark, data_dir)
    assert expected
    assert_same_rows(
        collect_rows(actual), [dict(zip(actual.columns, row)) for row in expected]
    )


def test_schema_profile_matches_recursive_traversal(spark, data_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "float",
    }

    def walk(path, value):
        yield path, "null" if value is None else type_names.get(type(value), "boolean")
        for key, child in value.items() if isinstance(value, dict) else ():
            yield from walk(f"{path}.{key}", child)
        for child in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", child)

    expected = Counter()
    for _, line in _read_dump_lines(data_dir):
        expected.update(
            {
                field
                for item in (_parse_json_object(line) or {}).items()
                for field in walk(*item)
            }
        )
    actual = queries.dump_schema_profile(spark, data_dir).collect()
    assert {(path, json_type): count for path, json_type, count in actual} == expected


def test_ingest_reads_glob_and_counts_rejects(spark, tmp_path):
    # The truncated line and the limit notice are synthetic test data.
    write_gzip(
        tmp_path / "in" / "b.json.gz",
        [json_line(make_raw_tweet(1, text="copy")), '{"id": 2'],
    )
    write_gzip(
        tmp_path / "in" / "a.json.gz",
        ["", '{"limit": {}}', json_line(make_raw_tweet(1))],
    )
    write_gzip(
        tmp_path / "in" / "c.json.gz",
        [json_line(make_raw_tweet(3, text="untagged", tags=[]))],
    )
    (tmp_path / "in" / "notes.txt").write_text("not part of the dump")
    source = str(tmp_path / "in" / "*.gz")
    output = str(tmp_path / "out")

    result = ingest_dump(spark, source, output)
    assert [row.content for row in result.tweets.collect()] == ["hello"]
    assert [row.user_id_str for row in result.users.collect()] == ["1"]
    assert (result.malformed_lines, result.invalid_records) == (1, 2)
    assert dict(result.rejects.select("reason", "line").collect()) == {
        "malformed": '{"id": 2',
        "language": '{"limit": {}}',
        "hashtags": None,
    }
    assert result.rejects.select("id", "text").dropna().collect() == [(3, "untagged")]
    with pytest.raises(FileExistsError):
        ingest_dump(spark, source, output)

    scan_dump(spark, source, str(tmp_path / "bad"))
    rejects = spark.read.parquet(str(tmp_path / "bad")).select("line_no", "line")
    assert rejects.collect() == [(5, '{"id": 2')]


def test_deduplication_keeps_first_valid_record(spark):
    duplicates = [
        make_raw_tweet(1, text=None, arrival_no=1),
        make_raw_tweet(1, text="third", arrival_no=3),
        make_raw_tweet(1, text="", tags=["A", None, "", "A"], arrival_no=2),
    ]
    (tweet,) = flatten(deduplicate_tweets(make_raw_df(spark, duplicates))).collect()
    assert (tweet.content, tweet.hashtags) == ("", "A,,A")


def test_latest_profile_takes_all_fields_from_latest_record(spark):
    retweeted = {"id_str": "77", "user": profile("1", None, "")}
    rows = [
        make_raw_tweet(9, "1"),
        make_raw_tweet(2, "2", second=5, retweeted_status=retweeted),
    ]
    users = {
        row[0]: row[1:4]
        for row in get_latest_profiles(make_raw_df(spark, rows)).collect()
    }
    assert users["1"] == (None, "", "77")


def test_reverted_profile_creates_new_version(spark):
    rows = [make_raw_tweet(i, second=i) for i in range(4)]
    rows[2]["user"]["screen_name"] = None
    versions = (
        build_profile_versions(make_raw_df(spark, rows)).orderBy("version_no").collect()
    )
    assert [version.screen_name for version in versions] == ["name", None, "name"]
    assert [version.valid_to for version in versions] == [
        versions[1].valid_from,
        versions[2].valid_from,
        None,
    ]
