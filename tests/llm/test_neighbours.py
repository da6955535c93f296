"""Test nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_df, with_conflicting_columns
from tweetloom.llm import hamming, queries
from tweetloom.llm.neighbours import index_vectors, measure_recall, nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def _recall(vectors: np.ndarray, results: list) -> float:
    """Check scores and ranking, and return recall@20. Vector IDs must equal their row indices."""
    query_ids, hits = range(0, len(vectors), 20), 0
    for query_id in query_ids:
        neighbours = sorted(row for row in results if row.query_id == query_id)
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[r.vec_id] for r in neighbours], 1e-12
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:20]))
    return hits / (20 * len(query_ids))


@pytest.mark.parametrize("radius", [0, 19, 20, 31, 32, 47, 120, hamming.BITS])
def test_multi_index_returns_exactly_the_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    vectors = rng.random((3000, hamming.BITS)) - np.linspace(0, 1, 3000)[:, None] ** 2
    codes = hamming.encode(vectors, np.eye(hamming.BITS))
    distances = ((vectors > 0) != (vectors[300] > 0)).sum(axis=1)
    matches = np.concatenate(
        list(hamming.MultiIndex(codes).within(codes[300], lambda: radius))
    )
    assert sorted(matches) == list(np.flatnonzero(distances <= radius))


def test_recall_on_sample_data(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        _recall(vectors, queries.similar_embeddings(spark, large_dir).collect()) > 0.97
    )


def test_recall_on_clustered_vectors_with_varying_norms_across_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, 1, (6, 48))[rng.integers(6, size=1500)]
    vectors = (vectors + rng.normal(0, 0.5, vectors.shape)) * rng.lognormal(
        size=(1500, 1)
    )
    vectors = vectors.astype(np.float32)
    vectors_df = make_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    index = index_vectors(vectors_df, sample_rows=300)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        index, queries_df, shard_rows=400, block_rows=30
    ).cache()
    recall = _recall(vectors, neighbours_df.collect())
    assert recall > 0.97
    assert measure_recall(index, queries_df, neighbours_df, 20) == pytest.approx(recall)
    assert measure_recall(
        index, queries_df, neighbours_df.filter("rank <= 10"), 20
    ) == pytest.approx(0.5)


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = make_df(
        spark, [(i, np.linspace(0.1, 0.9, 37)) for i in range(300)], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        index_vectors(vectors_df), vectors_df.filter("vec_id = 2"), 4, shard_rows=70
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_deduplicates_ids_and_drops_invalid_vectors(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (1, [-2, 0]), (2, [3, 4]), (2, [9, 9])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, (None, [5, 5]), *enumerate(invalid_vectors, 3)],
            VECTORS_SCHEMA,
        )
    )
    neighbours_df = nearest_neighbours(
        index_vectors(vectors_df), vectors_df, shard_rows=1, block_rows=1
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 3),
        (0, 2, 1, -2),
        (1, 1, 0, -2),
        (1, 2, 2, -6),
        (2, 1, 0, 3),
        (2, 2, 1, -6),
    ]


def test_empty_tables(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert nearest_neighbours(index_vectors(empty_df), single_row_df).collect() == []
    assert nearest_neighbours(index_vectors(single_row_df), empty_df).collect() == []
