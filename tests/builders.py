"""Builders for small test inputs. All users and tweets are synthetic."""

import gzip
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tweetloom.ingest.cleaning import flatten, deduplicate_tweets
from tweetloom.operators.word_list import WordList
from tweetloom.schemas import INPUT_TABLES

START = datetime(2022, 12, 26, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def profile(
    user_id: str | None, name: str | None = "name", bio: str | None = "about"
) -> dict:
    return {"id_str": user_id, "screen_name": name, "description": bio}


def make_raw_tweet(
    tweet_id: int,
    author: str = "1",
    text: str | None = "hello",
    tags: Sequence[str | None] = ("tag",),
    second: int = 0,
    answers: str | None = None,
    repeats: str | None = None,
    **overrides,
) -> dict:
    """Build a valid `raw_tweets` row whose arrival time equals its creation time."""
    return {
        "arrival_no": tweet_id,
        "received_at": at(second),
        "id": tweet_id,
        "id_str": str(tweet_id),
        "lang": "en",
        "text": text,
        "created_at": at(second).strftime("%a %b %d %H:%M:%S +0000 %Y"),
        "user": {"id": 1, **profile(author), "followers_count": 1},
        "entities": {"hashtags": [{"text": tag} for tag in tags]},
        "in_reply_to_user_id": None,
        "in_reply_to_user_id_str": answers,
        "favorite_count": 1,
        "retweet_count": 1,
        "retweeted_status": (
            None if repeats is None else {"id_str": "0", "user": profile(repeats)}
        ),
    } | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(spark: SparkSession, raw_tweets: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("raw_tweets", raw_tweets))


def make_tweets_df(spark: SparkSession, raw_tweets: Iterable[dict]) -> DataFrame:
    return flatten(deduplicate_tweets(make_raw_df(spark, raw_tweets)))


def make_replies_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    """Build a tweets DataFrame with one reply per (author, replied-to user) edge."""
    replies = (
        make_raw_tweet(i, str(src), answers=str(dst))
        for i, (src, dst) in enumerate(edges)
    )
    return make_tweets_df(spark, replies)


def make_word_list(spark: SparkSession, *words: str, **options) -> WordList:
    return WordList(
        spark.createDataFrame([(word,) for word in words], "word string"), **options
    )


def json_line(row: dict) -> str:
    """Serialize a raw tweet as a JSON line for a dump file, omitting ingestion metadata."""
    return json.dumps(
        {key: row[key] for key in row if key not in ("arrival_no", "received_at")}
    )


def write_gzip(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
