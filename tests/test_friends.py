"""Test friend pair tables, scoring, adjacency documents and contact search."""

import json
import math
from collections import defaultdict

import pytest

from tests.builders import (
    make_raw_tweet,
    make_replies_df,
    make_tweets_df,
    make_word_list,
)
from tests.support import column_of, spy_row_counts, reference_rows
from tweetloom.friends import adjacency, jobs, scores, search
from tweetloom.friends.pairs import build_pair_table
from tweetloom.friends.search import search_contacts
from tweetloom.hashtags.usage import hashtags_by_author, interests
from tweetloom.ingest.queries import tweets_table
from tweetloom.keyed.jobs import bulk_load, keyed_table


def _build_combined_pairs(tweets_df, popular_tags_df):
    pair_tables = build_pair_table(tweets_df, "reply"), build_pair_table(
        tweets_df, "retweet"
    )
    return scores.combine_pair_tables(
        *pair_tables, interests(tweets_df, popular_tags_df)
    )


def _entries_by_user(data_dir: str) -> dict[str, list[dict]]:
    user_entries = defaultdict(list)
    for row in reference_rows(data_dir, "friend_table"):
        entry = {
            field: row[field]
            for field in adjacency.ENTRY_FIELDS
            if row[field] is not None
        }
        entry |= {
            field: pytest.approx(row[field], rel=1e-9)
            for field in ("hscore", "intscore")
        }
        user_entries[row["uid"]].append(entry)
        user_entries[row["cid"]].append(entry | {"cid": row["uid"]})
    return {
        user_id: sorted(entries, key=lambda entry: entry["cid"])
        for user_id, entries in user_entries.items()
    }


def test_friend_tables_match_hand_computed_values(spark):
    tweets_df = make_tweets_df(
        spark,
        [
            make_raw_tweet(
                1, "9", "early reply", ["X"] * 7 + ["pop"] * 9, second=0, answers="10"
            ),
            make_raw_tweet(
                2, "10", "late reply", ["x"] * 4 + ["POP"], second=60, answers="9"
            ),
            make_raw_tweet(3, "10", "retweet", ["x", "y"], second=30, repeats="9"),
        ],
    )
    pairs_df = _build_combined_pairs(tweets_df, make_word_list(spark, "pop"))
    hashtags_df = hashtags_by_author(tweets_df)

    (classic,) = scores.classic_friend_table(pairs_df, hashtags_df).collect()
    assert (classic.uid, classic.cid) == ("10", "9")
    assert classic.intscore == pytest.approx(math.log(1 + 2 * 2 + 1))
    assert classic.hscore == pytest.approx(1 + math.log(7 + 5 - 9))
    assert classic.rp_twlist == "early reply:::late reply"
    assert (classic.abs_latest, classic.cid_hash) == ("retweet", "x,y,x,x,x,x,POP")

    (fixed,) = scores.fixed_friend_table(pairs_df, hashtags_df).collect()
    assert (fixed.abs_latest, fixed.uid_hash) == ("late reply", "x,y,x,x,x,x,POP")


def test_paginates_hub_contacts_across_tasks(spark, strained):
    tweets_df = make_replies_df(spark, [(user_id, 3) for user_id in range(45)])
    pages_df = adjacency.pages(
        _build_combined_pairs(tweets_df, make_word_list(spark)), page_size=8
    ).filter("uid = '3'")
    contacts = sorted(["3", *map(str, range(45))])
    assert [
        [json.loads(entry)["cid"] for entry in page.data]
        for page in pages_df.orderBy("page_no").collect()
    ] == [contacts[start : start + 8] for start in range(0, 46, 8)]


def test_export_quarantines_invalid_ids(spark, tmp_path):
    user_ids = ["", "a<SEP>b", "a\rb", "ok"]
    documents_df = spark.createDataFrame(
        [(user_id, ["{}"]) for user_id in user_ids], ["uid", "data"]
    )
    lines_df = jobs.export_documents(
        documents_df, str(tmp_path / "out"), str(tmp_path / "aside")
    )
    assert lines_df.collect() == [("ok", '"ok<SEP>[{}]"', 1)]
    assert set(column_of(spark.read.parquet(str(tmp_path / "aside")))) == set(
        user_ids[:3]
    )


def test_search_avoids_scans_for_any_number_of_hot_users(spark, monkeypatch):
    scan_counts = spy_row_counts(monkeypatch, search, "_by_scanning")
    tweets_df = make_replies_df(spark, [(user_id, "friend") for user_id in range(5001)])
    requests_df = spark.range(10_001).selectExpr(
        "id AS request_id",
        "string(id div 2) AS user_id_str",
        "'reply' AS kind",
        "string(id) AS phrase",
        "'' AS hashtag",
    )
    scored_df = scores.score_pairs(tweets_df, make_word_list(spark))
    results_df = search_contacts(requests_df, tweets_df, scored_df, max_scans=1)
    assert (results_df.count(), scan_counts) == (10_001, [1])


def test_both_users_of_a_changed_pair_are_reloaded(spark, tmp_path):
    columns = ["uid", "cid", "intscore", "hscore", "abs_latest"]
    old_rows = [("a", "b", 1.0, 1.0, "x"), ("c", "d", 1.0, 1.0, "x")]
    new_rows = [old_rows[0], ("c", "d", 1.0, 1.0, "y"), ("d", "e", 1.0, 1.0, "z")]
    tables = (spark.createDataFrame(rows, columns) for rows in (old_rows, new_rows))
    changes_df = jobs.write_changes(*tables, str(tmp_path))
    assert dict(changes_df.select("uid", "action").collect()) == {
        "c": "updated",
        "d": "inserted",
    }
    assert sorted(column_of(spark.read.parquet(str(tmp_path / "users")))) == [
        "c",
        "d",
        "e",
    ]
