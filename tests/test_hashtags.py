"""Test hashtag reach, co-occurrence, author similarity and the popular hashtag list."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from tests.builders import make_raw_tweet, make_tweets_df, make_word_list
from tests.support import column_of, spy_row_counts, reference_rows
from tweetloom.hashtags import queries, sketches
from tweetloom.hashtags.cooccurrence import tag_pairs
from tweetloom.hashtags.jobs import refresh_popular_list
from tweetloom.hashtags.similarity import find_similar_authors
from tweetloom.sources.word_lists import read_entries


def test_reach_approximates_distinct_author_count(spark, data_dir):
    tweet_ids = defaultdict(set)
    author_ids = defaultdict(set)
    for tag_use in reference_rows(data_dir, "tag_uses"):
        if tag_use["ts"]:
            for period in (
                "all",
                str(tag_use["ts"].date() - timedelta(tag_use["ts"].weekday())),
            ):
                tweet_ids[tag_use["tag"], period].add(tag_use["id"])
                author_ids[tag_use["tag"], period].add(tag_use["user_id_str"])
    reach_rows = queries.approx_hashtag_reach(spark, data_dir).collect()
    assert {row[:2]: row.tweet_count for row in reach_rows} == {
        k: len(v) for k, v in tweet_ids.items()
    }
    for row in reach_rows:
        assert row.author_estimate == pytest.approx(len(author_ids[row[:2]]), rel=0.05)


@pytest.mark.parametrize("max_plain_tags", [1, 4, 100])
def test_pair_counts_include_tweets_with_many_tags(spark, strained, max_plain_tags):
    rng = random.Random(5)
    tag_sets = [sorted(map(str, rng.sample(range(40), 1 + i % 4))) for i in range(120)]
    tag_sets += [sorted(map(str, rng.sample(range(90), 30))) for _ in range(3)]
    tag_sets += tag_sets[-1:] * 2
    tweets_df = make_tweets_df(
        spark,
        [make_raw_tweet(tweet_id, tags=tags) for tweet_id, tags in enumerate(tag_sets)],
    )
    pair_counts = Counter(pair for tags in tag_sets for pair in combinations(tags, 2))
    actual = {
        row[:2]: row.pair_count
        for row in tag_pairs(tweets_df, max_plain_tags).collect()
    }
    assert actual == {pair: count for pair, count in pair_counts.items() if count > 1}


def test_handles_tweet_with_100k_tags(spark):
    rows = [
        make_raw_tweet(1, tags=list(map(str, range(100_000)))),
        make_raw_tweet(2, tags=["5", "77", "x"]),
    ]
    assert tag_pairs(make_tweets_df(spark, rows)).collect() == [
        ("5", "77", 2, 2, 2, 1.0)
    ]


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_similar_authors_match_brute_force_jaccard(spark, strained, threshold):
    rng = random.Random(11)
    tags_by_user = {}
    for user_id in range(150):
        tag_pool = range(user_id % 5 * 9, user_id % 5 * 9 + [8, 14, 300][user_id % 3])
        tags_by_user[str(user_id)] = {
            -1,
            *rng.sample(tag_pool, rng.randrange(2, len(tag_pool))),
        }
    tag_uses = [
        (user_id, str(tag), 1) for user_id, tags in tags_by_user.items() for tag in tags
    ]
    pairs_df = find_similar_authors(
        spark.createDataFrame(tag_uses, ["user_id_str", "tag", "uses"]), threshold
    )
    expected = [
        (uid, cid, len(a & b), len(a & b) / len(a | b))
        for (uid, a), (cid, b) in combinations(sorted(tags_by_user.items()), 2)
        if min(len(a), len(b)) >= 5 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert expected and sorted(pairs_df.collect()) == expected


def test_approx_similarity_scales_linearly_with_high_recall(spark, monkeypatch):
    sketch_counts = spy_row_counts(monkeypatch, sketches, "_sketches")
    candidate_counts = spy_row_counts(monkeypatch, sketches, "_candidates")
    rng = random.Random(5)

    def sample_tags(cluster_id: int) -> list[str]:
        common_tags = rng.sample("abcdefghij", 2)
        cluster_tags = rng.sample("tuvwxyz", 4)
        return common_tags + [f"{cluster_id}{tag}" for tag in cluster_tags]

    for num_authors in (500, 2000):
        tag_uses = [
            (str(user_id), tag, 1)
            for user_id in range(num_authors)
            for tag in sample_tags(user_id // 5)
        ]
        interests_df = spark.createDataFrame(tag_uses, ["user_id_str", "tag", "uses"])
        approx_pairs = set(sketches.find_similar_authors_approx(interests_df).collect())
    assert (
        sketch_counts[1] < 4.5 * sketch_counts[0]
        and candidate_counts[1] < 4.5 * candidate_counts[0]
    )
    exact_pairs = set(find_similar_authors(interests_df).collect())
    assert approx_pairs <= exact_pairs and len(approx_pairs) > 0.98 * len(exact_pairs)


@pytest.mark.parametrize(("common", "own"), [(3, 5), (40, 80)])
def test_candidate_join_filters_false_positives(spark, monkeypatch, common, own):
    candidate_counts = spy_row_counts(monkeypatch, sketches, "_candidates")
    cluster_by_user = {str(user_id): user_id for user_id in range(60)} | {"twin": 0}
    tag_uses = [
        (user_id, f"all{i}", 1) for user_id in cluster_by_user for i in range(common)
    ]
    tag_uses += [
        (user_id, f"{cluster_id}/{i}", 1)
        for user_id, cluster_id in cluster_by_user.items()
        for i in range(own)
    ]
    interests_df = spark.createDataFrame(tag_uses, ["user_id_str", "tag", "uses"])
    actual = sketches.find_similar_authors_approx(interests_df).collect()
    assert actual == [("0", "twin", common + own, 1.0)]
    assert candidate_counts == [1]


def test_approx_similarity_handles_small_and_large_tag_sets(spark, strained):
    tag_counts = {"a": 20, "b": 30, "c": 40, "d": 900, "e": 1100, "f": 1500}
    tag_uses = [
        (user_id, str(tag), 1)
        for user_id, num_tags in tag_counts.items()
        for tag in range(num_tags)
    ]
    interests_df = spark.createDataFrame(tag_uses, ["user_id_str", "tag", "uses"])
    pairs = [*combinations("abc", 2), *combinations("def", 2)]
    expected = [
        (uid, cid, tag_counts[uid], tag_counts[uid] / tag_counts[cid])
        for uid, cid in pairs
    ]
    assert (
        sorted(sketches.find_similar_authors_approx(interests_df).collect()) == expected
    )


def test_refreshed_popular_list_is_readable_as_word_list(spark, tmp_path):
    rows = [
        make_raw_tweet(1, "1", tags=["B", "a", "two\nlines"]),
        make_raw_tweet(2, "2", tags=["b"]),
    ]
    output_path = str(tmp_path / "list")
    top_tags_df = refresh_popular_list(
        make_tweets_df(spark, rows), make_word_list(spark, "a"), output_path
    )
    assert [row.listed for row in sorted(top_tags_df.collect())] == [False, True, False]
    assert column_of(read_entries(spark, output_path)) == ["b", "a"]
