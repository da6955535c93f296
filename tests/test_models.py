"""Tests for model output rows on edge-case input and model quality on held-out or large data."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5, size

from tests.builders import at, make_raw_tweet, make_raw_df, make_tweets_df
from tests.support import connect, spy_row_counts, collect_rows, reference_rows
from tweetloom.ingest.inputs import load_clean_tweets, load_deduplicated_tweets
from tweetloom.models import grouping, queries
from tweetloom.models.audiences import learn_audiences
from tweetloom.models.forecasts import forecast_returns, forecast_retweets
from tweetloom.models.grouping import Grouping
from tweetloom.models.recommendations import TagModel, recommend_tags
from tweetloom.models.related_words import related_words
from tweetloom.models.topics import learn_topics, word_vectors
from tweetloom.sources.word_lists import read_input_word_list
from tweetloom.sql import build_statement
from tweetloom.text.scoring import ENGLISH


def _entropy(words: list[dict], get_topic) -> float:
    joint, totals = Counter(), Counter()
    for row in words:
        joint[get_topic(row["id"]), row["word"].lower()] += row["word_count"]
        totals[get_topic(row["id"])] += row["word_count"]
    return (
        -sum(n * math.log(n / totals[topic]) for (topic, _), n in joint.items())
        / totals.total()
    )


def _tags_by_period(data_dir: str) -> tuple[dict, dict]:
    allowed_tags = {row["tag"] for row in reference_rows(data_dir, "user_tag_counts")}
    train_tags = defaultdict(set)
    test_tags = defaultdict(set)
    for row in reference_rows(data_dir, "tag_uses"):
        if row["ts"] and row["tag"] in allowed_tags:
            period_tags = train_tags if row["ts"] < datetime(2023, 1, 9) else test_tags
            period_tags[row["user_id_str"]].add(row["tag"])
    return train_tags, test_tags


def test_every_tweet_with_words_is_assigned_a_topic(spark, odd_dir):
    totals = Counter()
    for row in reference_rows(odd_dir, "topic_word_counts"):
        totals[row["id"]] += row["word_count"]
    actual = queries.tweet_topic_model(spark, odd_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(totals.items())
    assert {row.topic for row in actual} <= set(range(12))


def test_topics_reduce_word_entropy(spark, large_dir):
    topics = dict(
        queries.tweet_topic_model(spark, large_dir).select("id", "topic").collect()
    )
    words = reference_rows(large_dir, "topic_word_counts")
    assert (
        _entropy(words, topics.get)
        < _entropy(words, lambda tweet_id: tweet_id % 12) - 0.8
    )


def test_reloaded_topic_model_reproduces_assignments(spark, tmp_path):
    vocabularies = [["sun", "Moon", "star"], ["cat", "dog", "ox"]]
    tokenized = spark.createDataFrame(
        list(enumerate(vocabularies * 20)), ["id", "topic_words"]
    )
    topics = dict(
        learn_topics(tokenized, str(tmp_path)).select("id", "topic").collect()
    )
    reassigned = Grouping.load(spark, str(tmp_path / "model")).assign(
        word_vectors(tokenized)
    )
    assert dict(reassigned.select("owner", "group").collect()) == topics
    top_words = spark.read.parquet(str(tmp_path / "leading_words"))
    assert {
        row.word for row in top_words.filter(col("topic") == topics[0]).collect()
    } == {
        "sun",
        "moon",
        "star",
    }


def test_topic_training_reshuffles_only_rare_words(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(grouping, "_FREQUENT_ITEMS", 8, raising=False)
    shuffled_counts = spy_row_counts(monkeypatch, grouping, "salted_join")
    texts = [["sun", "moon", "star"], ["cat", "dog", "ox"]] * 50
    texts += [["sun", f"rare{i}"] for i in range(5)]
    tokenized = spark.createDataFrame(list(enumerate(texts)), ["id", "topic_words"])
    assert learn_topics(tokenized, str(tmp_path)).count() == len(texts)
    assert set(shuffled_counts) == {5}


@pytest.mark.parametrize("frequent_items", [0, 6, 1000])
def test_assignments_are_independent_of_vector_partitioning(
    spark, strained, monkeypatch, frequent_items
):
    monkeypatch.setattr(grouping, "_FREQUENT_ITEMS", frequent_items)
    entries = [
        (i, item, 1 + i % 3) for i in range(30) for item in ("all", f"some{i % 4}")
    ]
    entries += [(7, f"rare{i}", 2) for i in range(20)] + [
        (None, "all", 1),
        (None, "rare1", 1),
    ]
    entries += [(3, "rare3", 1), (4, None, 1), (40, "unknown", 1)]
    vocabulary = sorted({item for _, item, _ in entries} - {None, "unknown", "some0"})
    weights = [(item, [math.sin(i), math.cos(i)]) for i, item in enumerate(vocabulary)]
    model = Grouping(spark.createDataFrame(weights, ["item", "weights"]), [0.0, 0.1])
    vectors = grouping.SparseVectors(spark.createDataFrame(entries))
    expected = Counter(model.assign(vectors).collect())
    with vectors:
        assert Counter(model.assign(vectors).collect()) == expected


def test_every_author_with_tags_is_assigned_a_cluster(spark, odd_dir, strained):
    tag_counts = Counter(
        row["user_id_str"] for row in reference_rows(odd_dir, "user_tag_counts")
    )
    actual = queries.user_interest_clusters(spark, odd_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(tag_counts.items())
    assert {row.cluster for row in actual} <= set(range(12))


def test_clustering_reduces_sum_of_squared_errors(spark, large_dir):
    vectors = defaultdict(dict)
    for row in reference_rows(large_dir, "user_tag_counts"):
        vectors[row["user_id_str"]][row["tag"]] = row["uses"]
    actual = queries.user_interest_clusters(spark, large_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (u, len(v)) for u, v in vectors.items()
    )

    def compute_sse(users: list[str]) -> float:
        total = Counter()
        for user in users:
            norm = math.hypot(*vectors[user].values())
            total.update({tag: count / norm for tag, count in vectors[user].items()})
        return len(users) - sum(value**2 for value in total.values()) / max(
            len(users), 1
        )

    clusters = [
        [user for user, _, label in actual if label == cluster] for cluster in range(12)
    ]
    assert sum(map(len, clusters)) == len(actual)
    assert sum(map(compute_sse, clusters)) < 0.96 * compute_sse(list(vectors))


def test_authors_with_proportional_tag_counts_share_a_cluster(
    spark, strained, tmp_path
):
    tag_counts = [(f"{tag}{i}", tag, i) for tag in "ab" for i in range(1, 12)]
    tag_counts += [(f"both{i}", tag, 3 * i) for tag in "ab" for i in range(1, 12)]
    interests = spark.createDataFrame(tag_counts, ["user_id_str", "tag", "uses"])
    actual = learn_audiences(interests, str(tmp_path)).collect()
    assert (
        len({(user.rstrip("0123456789"), cluster) for user, _, cluster in actual}) == 3
    )
    top_tags = spark.read.parquet(str(tmp_path / "leading_tags"))
    assert {row.tag for row in top_tags.filter("rank = 1").collect()} == {"a", "b"}


def test_clustering_distinguishes_tags_with_hash_collisions(spark, tmp_path):
    candidates = spark.range(300_000).select(md5(col("id").cast("string")).alias("tag"))
    tags_by_hash = candidates.groupBy(F.hash("tag")).agg(
        collect_list("tag").alias("tags")
    )
    colliding_tags = tags_by_hash.filter(size("tags") == 2).first().tags
    tag_counts = [(f"{tag} {i}", tag, 1) for tag in colliding_tags for i in range(5)]
    interests = spark.createDataFrame(tag_counts, ["user_id_str", "tag", "uses"])
    assert (
        learn_audiences(interests, str(tmp_path)).select("cluster").distinct().count()
        == 2
    )


def test_recommends_remaining_theme_tags_to_author_with_500_tags(spark):
    def make_user_tags(prefix: str, count: int, tags: range) -> list[tuple]:
        return [(f"{prefix}{i}", f"tag{tag}") for i in range(count) for tag in tags]

    user_tags = make_user_tags("broad", 1, range(500)) + make_user_tags(
        "peer", 2, range(510)
    )
    for start in range(1000, 1200, 20):
        user_tags += make_user_tags(f"other{start}-", 40, range(start, start + 20))
    model = TagModel(spark.createDataFrame(user_tags, ["user_id_str", "tag"]))
    recommendations = model.theme_offers(model.popular_offers(10), 10).filter(
        "user_id_str = 'broad0'"
    )
    assert {row.tag for row in recommendations.collect()} == {
        f"tag{tag}" for tag in range(500, 510)
    }


def test_recommendations_fill_top_k_with_known_unused_tags(spark, data_dir):
    train_tags, _ = _tags_by_period(data_dir)
    known_tags = set().union(*train_tags.values())
    recommendations = defaultdict(dict)
    for user, rank, tag in queries.hashtag_recommendations(spark, data_dir).collect():
        recommendations[user][tag] = rank
    assert recommendations.keys() <= train_tags.keys()
    for user, used in train_tags.items():
        assert recommendations[user].keys() <= known_tags - used
        assert sorted(recommendations[user].values()) == list(
            range(1, min(10, len(known_tags - used)) + 1)
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir, tmp_path):
    train_tags, test_tags = _tags_by_period(large_dir)
    author_counts = Counter(tag for used in train_tags.values() for tag in used)
    ranking = sorted(author_counts, key=lambda tag: (-author_counts[tag], tag))
    baseline_hits = sum(
        not test_tags[user].isdisjoint(
            islice((tag for tag in ranking if tag not in used), 10)
        )
        for user, used in train_tags.items()
    )
    popular_tags = read_input_word_list(spark, large_dir, "popular_hashtags")
    report_path = str(tmp_path / "report")
    tweets = load_clean_tweets(spark, large_dir)
    recommendations = recommend_tags(
        tweets, popular_tags, queries.RECOMMENDATION_CUT, report_path
    ).collect()
    hits = len({user for user, _, tag in recommendations if tag in test_tags[user]})
    assert spark.read.parquet(report_path).collect() == [(hits, baseline_hits)]
    assert hits > 3 * baseline_hits


def test_return_model_scores_expected_held_out_pairs(spark, odd_dir):
    history, returned_pairs = defaultdict(list), set()
    for row in reference_rows(odd_dir, "pair_tweets"):
        if row["ts"] and row["uid"] != row["cid"]:
            if row["ts"] < datetime(2023, 1, 2):
                history[row["uid"], row["cid"]].append(row["id"])
            else:
                returned_pairs.add((row["uid"], row["cid"]))
    actual = queries.pair_return_model(spark, odd_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*pair, len(ids), pair in returned_pairs)
        for pair, ids in history.items()
        if min(ids) % 5 == 0
    )
    assert actual and all(0 <= row.probability <= 1 for row in actual)


def test_return_model_auc_exceeds_threshold(spark, large_dir, tmp_path):
    tweets = load_clean_tweets(spark, large_dir)
    predictions = forecast_returns(tweets, queries.RETURN_CUT, str(tmp_path)).collect()
    positive_scores, negative_scores = (
        np.array([row.probability for row in predictions if row.returned == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.63
    assert spark.read.parquet(str(tmp_path / "report")).first()[0] == pytest.approx(
        auc, abs=1e-3
    )


def test_every_held_out_tweet_has_finite_prediction(spark, odd_dir):
    expected = connect(odd_dir).sql(
        f"SELECT id, ln(1.0 + retweet_count) FROM ({build_statement('english_tweets')}) "
        "WHERE retweeted_status IS NULL AND retweet_count >= 0 AND id % 5 = 0"
    )
    predictions = queries.retweet_count_model(spark, odd_dir).collect()
    assert {row.id: row.actual for row in predictions} == pytest.approx(
        dict(expected.fetchall())
    )
    assert predictions and all(math.isfinite(row.predicted) for row in predictions)


def test_retweet_model_outperforms_mean_baseline(spark, large_dir, tmp_path):
    predictions = forecast_retweets(
        load_deduplicated_tweets(spark, large_dir, ENGLISH), str(tmp_path)
    )
    actual, predicted = np.array(predictions.select("actual", "predicted").collect()).T
    rmse = math.sqrt(np.mean((actual - predicted) ** 2))
    assert rmse < 0.7 * actual.std()
    (report,) = collect_rows(spark.read.parquet(str(tmp_path / "report")))
    assert report == pytest.approx(
        {"rmse": rmse, "baseline_rmse": actual.std()}, rel=0.01
    )


@pytest.mark.parametrize("ids", [(5,), (5, 6)])
def test_forecasts_handle_empty_or_minimal_training_set(spark, tmp_path, ids):
    rows = [make_raw_tweet(tweet_id, answers=f"user {tweet_id}") for tweet_id in ids]
    (pair,) = forecast_returns(
        make_tweets_df(spark, rows), at(60), str(tmp_path / "a")
    ).collect()
    (tweet,) = forecast_retweets(
        make_raw_df(spark, rows), str(tmp_path / "b")
    ).collect()
    assert 0 <= pair.probability <= 1 and math.isfinite(tweet.predicted)


def test_related_words_belong_to_same_topic(spark):
    vocabularies = [["Sun", "moon", "star"], ["cat", "dog", "ox"]]
    tokenized = spark.createDataFrame(
        [(vocabularies[i % 2],) for i in range(20)], ["topic_words"]
    )
    actual = related_words(tokenized).filter("word = 'sun'").collect()
    assert {row.related for row in actual} == {"moon", "star"}


def test_words_with_single_cooccurrence_are_related(spark):
    actual = related_words(
        spark.createDataFrame([(["ox", "yak"],)], ["topic_words"])
    ).collect()
    assert sorted((row.word, row.related) for row in actual) == [
        ("ox", "yak"),
        ("yak", "ox"),
    ]
