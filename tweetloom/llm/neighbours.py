"""Approximate nearest neighbour search by inner product, using multi-index hashing of binary codes.

Vectors are hash-partitioned by id into shards, and queries into blocks, so task size stays bounded
even when many vectors are similar. Within a shard, a query retrieves all codes within a Hamming
radius and reranks those candidates exactly. The radius is chosen so that it very likely covers any
vector that beats the current k-th best, so it adapts to the data and recall needs no manual tuning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    mode,
    xxhash64,
)

from tweetloom.llm import hamming
from tweetloom.llm.columnar import text_bytes
from tweetloom.operators.ordering import first_per_key, top_per_key
from tweetloom.operators.skew import explode_salts, hash_salt
from tweetloom.session import shuffle_partitions
from tweetloom.sources.scratch import stash, stash_with_metrics

# A shard's lookup tables use 1 KB per code for each of up to nine probe depths.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4096

# Takes a shard's codes and returns a function mapping a query code and radius to candidate batches.
_Retriever = Callable[
    [np.ndarray], Callable[[np.ndarray, Callable[[], int]], Iterator[np.ndarray]]
]


@dataclass(frozen=True)
class VectorIndex:
    """A materialised table of `size` rows (vec_id, embedding, code) and its encoding `rotation`."""

    rows: DataFrame
    size: int
    rotation: np.ndarray


def index_vectors(
    vectors: DataFrame, sample_rows: int = 5000, seed: int = 0
) -> VectorIndex:
    """Encode the valid rows of `vectors` (vec_id, embedding) using a rotation fitted on a sample.

    The sample is the `sample_rows` rows with the smallest id hash. A row is dropped if its id or
    vector is null, if the vector is all zeros or contains a null or non-finite value, or if its
    dimension is not the most common one. Duplicate ids are resolved by keeping the smallest vector.
    """
    valid_df = stash(_filter_valid_vectors(vectors), "vectors")
    dim = valid_df.agg(mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    valid_df = valid_df.filter(F.size("embedding") == dim)
    sample = valid_df.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    rotation = hamming.learn_rotation(_embedding_matrix(sample, dim), seed)
    return VectorIndex(*_encode_vectors(valid_df, rotation), rotation)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 20,
    margin: float = 2.0,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `count` matches by inner product as (query_id, rank, vec_id, score).

    `queries` has columns (vec_id, embedding); invalid queries (see `index_vectors`) yield no rows.
    Self-matches are excluded by id. Scores are exact, in double precision, and ties are broken by
    the smaller id. `margin` widens the radius in standard deviations; 2 gives over 99% recall.
    """

    def retriever(codes: np.ndarray) -> Callable:
        return hamming.MultiIndex(codes).within

    return _search(index, queries, retriever, count, margin, shard_rows, block_rows)


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, count: int
) -> float:
    """Return the recall of `results` against each query's brute-force top `count` neighbours."""

    def retriever(codes: np.ndarray) -> Callable:
        return lambda code, radius: iter([np.arange(len(codes))])

    exact_df = _search(index, queries, retriever, count, 0, SHARD_ROWS, BLOCK_ROWS)
    hits_df = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    non_null_df = vectors.select(col("vec_id").cast("bigint"), "embedding").dropna()
    return first_per_key(
        non_null_df.filter(is_finite & is_nonzero), ["vec_id"], ["embedding"]
    )


def _embedding_matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["embedding"]), np.float64).reshape(-1, dim)


def _code_matrix(table: pa.Table) -> np.ndarray:
    data, _ = text_bytes(table["code"].combine_chunks())
    return data.reshape(-1, hamming.SUBSTRINGS)


def _encode_vectors(valid_df: DataFrame, rotation: np.ndarray) -> tuple[DataFrame, int]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = hamming.encode(_embedding_matrix(batch, len(rotation)), rotation)
            yield batch.append_column("code", pa.array(map(bytes, codes), pa.binary()))

    same_dim_df = valid_df.filter(F.size("embedding") == len(rotation))
    schema = valid_df.withColumn("code", lit(None).cast("binary")).schema
    encoded_df, metrics = stash_with_metrics(
        same_dim_df.mapInArrow(encode, schema), "codes"
    )
    return encoded_df, metrics["rows"]


def _search(
    index: VectorIndex,
    queries: DataFrame,
    retriever: _Retriever,
    count: int,
    margin: float,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    dim = len(index.rotation)
    encoded_queries, query_count = _encode_vectors(
        _filter_valid_vectors(queries), index.rotation
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        reranker = _ShardReranker(
            shard["vec_id"].to_numpy(), _embedding_matrix(shard, dim), count, margin
        )
        retrieve = retriever(_code_matrix(shard))
        query_ids = block["vec_id"].to_numpy()
        ids = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        for query_id, vector, code in zip(
            query_ids, _embedding_matrix(block, dim), _code_matrix(block)
        ):
            top_ids, top_scores = reranker.best(
                query_id, vector, partial(retrieve, code)
            )
            ids.append(top_ids)
            scores.append(top_scores)
        repeated_ids = np.repeat(
            query_ids, np.array([len(matches) for matches in ids[1:]], np.int64)
        )
        match_columns = {"vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
        return pa.table({"query_id": repeated_ids} | match_columns)

    num_shards = lit(max(math.ceil(index.size / shard_rows), 1))
    num_blocks = lit(max(math.ceil(query_count / block_rows), 1))
    salted_dfs = (
        index.rows.select(
            "*", hash_salt(num_shards, ["vec_id"]), explode_salts(num_blocks)
        ),
        encoded_queries.select(
            "*", explode_salts(num_shards), hash_salt(num_blocks, ["vec_id"])
        ),
    )
    # Set the partition count explicitly: a group's cost is not proportional to its size in bytes.
    num_partitions = shuffle_partitions(queries.sparkSession)
    keys = ["shard", "block"]
    left, right = (
        df.toDF(*encoded_queries.columns, *keys)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        for df in salted_dfs
    )
    matches_df = left.cogroup(right).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    top_df = top_per_key(matches_df, ["query_id"], [desc("score"), "vec_id"], count)
    return top_df.select("query_id", "rank", "vec_id", "score")


class _ShardReranker:
    """Reranks the vectors of one shard by their exact inner product with a query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int, margin: float):
        self._ids = ids
        self._vectors = vectors
        self._count = count
        self._margin = margin
        self._longest = np.linalg.norm(vectors, axis=1).max(initial=0)

    def best(
        self, query_id: int, query: np.ndarray, retrieve: Callable
    ) -> tuple[np.ndarray, ...]:
        """Return the top ids and scores among the rows `retrieve` finds in the adaptive radius."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        max_score = self._longest * np.linalg.norm(query)

        def get_radius() -> int:
            min_cosine = scores[-1] / max_score if len(ids) == self._count else 0
            return hamming.radius_for(min_cosine, self._margin)

        for rows in retrieve(get_radius):
            rows = rows[self._ids[rows] != query_id]
            # Unlike matmul, einsum gives identical vectors identical scores at any row position.
            products = np.einsum("ij,j->i", self._vectors[rows], query)
            keep_mask = products >= (scores[-1] if len(ids) == self._count else -np.inf)
            ids, scores = np.append(ids, self._ids[rows[keep_mask]]), np.append(
                scores, products[keep_mask]
            )
            order = np.lexsort((ids, -scores))[: self._count]
            ids, scores = ids[order], scores[order]
        return ids, scores
