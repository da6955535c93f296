"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tests.llm.support import (
    make_df,
    random_words,
    reference_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, spy_row_counts, collect_rows
from tweetloom.llm import minhash, near_duplicates, queries
from tweetloom.llm.components import label_components
from tweetloom.llm.linking import link_similar_within_groups
from tweetloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def _mutate_words(words: list[str], n_changes: int, rng: random.Random) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_changes))
    return [
        f"x{rng.randrange(9)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def _brute_force_clusters(texts: list[list[str]]) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts
    ]
    labels = np.arange(len(texts))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if labels[a] != labels[b] and 5 * len(left & right) >= 4 * len(left | right):
            labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return [
        (i, len(shingles), labels[i], i == labels[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = reference_rows(sample_dir, "near_duplicates")
    assert not all(row["kept"] for row in expected)
    assert_same_rows(collect_rows(queries.near_duplicates(spark, sample_dir)), expected)


def test_matches_brute_force_on_large_clusters_chains_and_templates(spark, strained):
    rng = random.Random(3)
    texts = [
        _mutate_words(random_words(1, 120), rng.choice([1, 2, 2, 2, 3]), rng)
        for _ in range(150)
    ]
    texts += [random_words(2, 600)[pos : pos + 100] for pos in range(0, 500, 9)]
    texts += [
        random_words(3, 100) + random_words(100 + i, rng.randint(8, 25))
        for i in range(80)
    ]
    texts += [random_words(4, 50)] * 100 + [
        random_words(i, 40) for i in range(1000, 1030)
    ]
    rng.shuffle(texts)
    expected = _brute_force_clusters(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    documents = make_df(spark, enumerate(map(" ".join, texts)))
    assert (
        sorted(near_duplicate_groups(documents, block_documents=16).collect())
        == expected
    )


def test_handles_edge_cases(spark):
    long_doc = random_words(5, 200_000)
    boundary_doc = random_words(6, 104)
    cases = [
        ((1, None), (0, 1, True)),
        ((2, ""), (0, 2, True)),
        ((3, " \n"), (0, 3, True)),
        ((4, "Short one"), (1, 4, True)),
        ((4, "Short one"), (1, 4, True)),
        ((5, "short\tONE "), (1, 4, False)),
        ((None, "short one"), (1, 4, False)),
        ((None, "alone"), (1, None, True)),
        ((5, "one short"), (1, 5, True)),
        ((6, "É"), (1, 6, True)),
        ((7, "é"), (1, 7, True)),
        ((8, " ".join(long_doc)), (199_996, 8, True)),
        ((9, " ".join(long_doc[30_000:])), (169_996, 8, False)),
        ((10, " ".join(long_doc[:100_000])), (99_996, 10, True)),
        ((11, " ".join(boundary_doc)), (100, 11, True)),
        ((12, " ".join(boundary_doc[:84])), (80, 11, False)),
        ((13, " ".join(boundary_doc[21:])), (79, 13, True)),
    ]
    documents = with_conflicting_columns(make_df(spark, [row for row, _ in cases]))
    actual = map(tuple, near_duplicate_groups(documents).collect())
    assert sorted(actual, key=repr) == sorted(
        ((row[0], *expected) for row, expected in cases), key=repr
    )

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected_rows = {row for row, expected in cases if expected[2]}
    assert sorted((row[:2] for row in deduplicated.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []


def test_comparison_count_is_linear_when_all_members_are_similar(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(member: int, candidates: np.ndarray) -> np.ndarray:
        comparisons.add(len(candidates))
        return candidates

    nodes = spark.range(5000).toDF("node")
    members = nodes.withColumns(
        dict.fromkeys(["group", "typicality", "size"], expr("1L"))
    )
    payloads = nodes.withColumn("payload", lit(0))
    edges = link_similar_within_groups(
        members, payloads, lambda _: match_all, block_size=100
    )
    assert edges.filter("a != b").count() == comparisons.value == 4999


def test_labels_connected_components_spanning_multiple_tasks(spark, strained):
    edges = [
        *pairwise(range(300)),
        *((-1, leaf) for leaf in range(1000, 1200)),
        (500, 501),
        (9, 9),
    ]
    labels = label_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=60
    )
    components = labels.groupBy("name").agg(F.min("node"), count("*")).drop("name")
    assert sorted(components.collect()) == [(-1, 201), (0, 300), (500, 2)]


def test_minhash_collisions_follow_binomial_distribution():
    texts = [
        " ".join(random_words(i, 104)[:length])
        for i in range(1000)
        for length in (104, 84)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts), 5))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(minhash.COORDINATES * 0.8, abs=0.5)
    assert collisions.var() == pytest.approx(minhash.COORDINATES * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= minhash.min_collisions(0.8, 1e-6)


def test_avoids_all_pairs_comparison_for_large_group_below_threshold(
    spark, monkeypatch
):
    regrouped_counts = spy_row_counts(monkeypatch, near_duplicates, "_by_rare_shingles")
    rng = random.Random(4)
    texts = [random_words(7, 200)] + [
        _mutate_words(random_words(7, 200), 7, rng) for _ in range(300)
    ]
    documents = make_df(spark, enumerate(map(" ".join, texts)))
    actual = near_duplicate_groups(documents, block_documents=50).collect()
    assert sorted(actual) == _brute_force_clusters(texts)
    assert regrouped_counts[0] < 300 * 40
