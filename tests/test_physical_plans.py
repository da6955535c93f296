"""Tests for the main queries' physical plans: scans, shuffle counts and disallowed operators."""

import re

import pytest

from tweetloom.friends import adjacency
from tweetloom.friends.pairs import build_pair_table
from tweetloom.friends.queries import friend_table, friend_table_base64
from tweetloom.ingest.cleaning import flatten, deduplicate_tweets
from tweetloom.ingest.dump import parse_lines
from tweetloom.ingest.queries import tweets_table
from tweetloom.network.queries import pair_reciprocity
from tweetloom.session import settings
from tweetloom.sources.tables import read_input_table
from tweetloom.sources.word_lists import read_input_word_list
from tweetloom.text.inputs import english_texts
from tweetloom.text.scoring import score_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_scan_pushes_down_validation_filters_and_prunes_nested_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(pair_reciprocity(spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "In(lang" in pushed_filters and "IsNotNull(user.id_str)" in pushed_filters
    assert "description" not in read_schema and "favorite_count" not in read_schema


def test_dump_line_is_parsed_once(spark, sample_dir, plan_of):
    tweets = flatten(
        deduplicate_tweets(
            parse_lines(read_input_table(spark, sample_dir, "dump_lines"))
        )
    )
    plan = plan_of(tweets)
    assert plan.count("from_json(StructField(_") == 1
    # The other two calls are in the branch that restores number formatting in string fields.
    assert plan.count("from_json") == 3 and plan.count("THEN from_json") == 1


def test_pair_table_uses_one_shuffle_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(build_pair_table(tweets_table(spark, sample_dir), "reply"))
    assert _count_shuffles(plan) == 1 and "Join" not in plan
    assert "PushedFilters: [IsNotNull(replier_id_str)]" in plan


def test_documents_use_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(adjacency.documents(friend_table(spark, sample_dir)))
    assert (_count_shuffles(plan), plan.count("FileScan")) == (1, 1)
    assert "uid_hash" not in plan


def test_scoring_shuffles_only_for_deduplication(spark, sample_dir, plan_of):
    word_lists = (
        read_input_word_list(spark, sample_dir, name)
        for name in ("stop_words", "banned_words")
    )
    plan = plan_of(score_table(english_texts(spark, sample_dir), *word_lists))
    assert _count_shuffles(plan) == 1 and not re.search("Join|Python|Arrow", plan)


def test_friend_table_salts_hot_keys_without_forcing_broadcast(
    spark, odd_dir, strained, plan_of
):
    plan = plan_of(friend_table_base64(spark, odd_dir))
    assert "salt" in plan and not re.search(
        "Broadcast|Cartesian|SinglePartition|Python", plan
    )
