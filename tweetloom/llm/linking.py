"""Link similar group members without materialising all pairs or loading a large group in one task.

Members that are already connected are not compared, and only edges that merge components are kept.
The result has about one edge per member, but the same connected components as all similar pairs.

A large group is split into blocks, and its anchor (the most typical member) is replicated to each.
Members connected to the anchor within their block are transitively connected, which resolves large
sets of duplicates in linear time. Only the remaining unanchored members, flagged by the `strays`
column, are compared against the other blocks, one tile at a time.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tweetloom.operators.skew import explode_salts, hot_keys, hash_salt, salted_join
from tweetloom.session import shuffle_partitions
from tweetloom.sources.scratch import stash, stash_with_metrics

# Takes an array of member payloads and returns a filter. Given a query index and candidate indices
# into that array, the filter returns the candidates that are similar to the query.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_TILES_PER_BATCH = 256


def link_similar_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_size: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (a, b) connecting any two similar nodes in a group, directly or transitively.

    `members` (group, node, typicality, size) and `payloads` (node, payload) are materialised
    tables. The member sizes in each block sum to about `block_size`.

    `regroup` can prune most comparisons for unanchored nodes. It takes (group, node, strays,
    payload) for all groups containing such nodes, and must return new `members` in which each
    unanchored node shares a group with every node similar to it.
    """
    groups, metrics = stash_with_metrics(
        _deduplicate_groups(members, block_size), "groups", most=F.max("count")
    )
    hot_groups = hot_keys(
        groups, "group", count=F.sum("count"), at_most=metrics["most"] or 0
    )

    def join_on_group(df: DataFrame, group_stats: DataFrame) -> DataFrame:
        return salted_join(df, group_stats, "group", spread=["node"], hot=hot_groups)

    n_blocks = col("blocks")
    is_anchor = col("node") == col("anchor")
    block_id = hash_salt(n_blocks, ["node"])
    tile_ids = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(block_id)
    )
    block_members = join_on_group(members.select("group", "node"), groups).withColumns(
        {"root": col("node"), "seeks": lit(True)}
    )
    block_rows = block_members.join(payloads, "node").withColumn(
        "tile", explode(tile_ids)
    )
    merged, metrics = stash_with_metrics(
        _merge_tiles(block_rows, matcher), "blocks", strays=count_if("strays")
    )
    edges = merged.select(col("node").alias("a"), col("merged").alias("b"))
    if not metrics["strays"]:
        return edges.distinct()

    counts = (
        merged.filter("strays").groupBy("group").agg(count("*").alias("stray_count"))
    )
    n_bands = ceil(n_blocks * col("stray_count") / col("count")).cast("int")
    unresolved = join_on_group(
        merged, groups.join(counts, "group").withColumn("bands", n_bands)
    )
    with_roots = unresolved.distinct().withColumn("root", col("merged"))
    with_payloads = stash(with_roots.join(payloads, "node"), "unsettled")
    if regroup:
        regrouped = stash(regroup(with_payloads), "regrouped")
        return edges.union(
            link_similar_within_groups(regrouped, payloads, matcher, block_size)
        ).distinct()

    queries = with_payloads.filter("strays").withColumn(
        "block", explode_salts(n_blocks)
    )
    candidates = with_payloads.withColumn("band", explode_salts(col("bands")))
    tiled = queries.withColumns(
        {"band": hash_salt(col("bands"), ["node"]), "seeks": lit(True)}
    ).unionByName(candidates.withColumns({"block": block_id, "seeks": lit(False)}))
    tile_id = col("band").cast("bigint") * n_blocks + col("block")
    cross_block = _merge_tiles(tiled.withColumn("tile", tile_id), matcher)
    return edges.union(cross_block.select("root", "merged")).distinct()


def _deduplicate_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Return (group, count, anchor, blocks) once per distinct set of two or more members."""
    fingerprint = (bit_xor(xxhash64("node", lit(seed))) for seed in range(2))
    groups = members.groupBy("group").agg(
        count("*").alias("count"),
        F.max(struct("typicality", "node"))["node"].alias("anchor"),
        ceil(F.sum("size") / block_size).cast("int").alias("blocks"),
        array(*fingerprint).alias("fingerprint"),
    )
    by_fingerprint = groups.filter("count > 1").groupBy(
        "fingerprint", "count", "anchor", "blocks"
    )
    return by_fingerprint.agg(F.min("group").alias("group")).drop("fingerprint")


def _merge_tiles(df: DataFrame, matcher: Matcher) -> DataFrame:
    """Merge components within each tile, returning each row's old `root` and new root, `merged`.

    Query rows (`seeks` is true) are compared against the tile's non-query rows, or against each
    other if the tile contains only query rows.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (_merge_tile(tile, matcher) for tile in _iter_tiles(batches))
        for chunk in batched(merged, _TILES_PER_BATCH):
            columns = {
                name: np.concatenate([tile[name] for tile in chunk])
                for name in chunk[0]
            }
            yield pa.record_batch(columns)

    tiles = df.select(
        "group", "tile", "anchor", "blocks", "node", "root", "seeks", "payload"
    )
    # Tile cost is not proportional to byte size, so Spark must not size the partitions by bytes.
    partitioned = tiles.repartition(
        shuffle_partitions(df.sparkSession), "group", "tile"
    )
    sort_keys = ["group", "tile", desc("seeks"), col("node") != col("anchor"), "node"]
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        merge_partition,
        "group bigint, node bigint, root bigint, merged bigint, strays boolean",
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["group"], batch["tile"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch[start:end]

    for _, tile_runs in groupby(iter_runs(), itemgetter(0)):
        yield pa.concat_batches([run for _, run in tile_runs])


def _merge_tile(tile: pa.RecordBatch, matcher: Matcher) -> dict[str, np.ndarray]:
    columns = {name: tile[name].to_numpy() for name in ("group", "node", "root")}
    merged = columns["root"].copy()
    n_queries = tile["seeks"].true_count
    anchor = tile["anchor"][0].as_py()
    filter_candidates = matcher(tile["payload"])
    for row in range(n_queries):
        start = row + 1 if n_queries == len(tile) else n_queries
        candidates = start + np.flatnonzero(merged[start:] != merged[row])
        if len(candidates) and len(matches := filter_candidates(row, candidates)):
            roots = np.append(merged[matches], merged[row])
            merged[np.isin(merged, roots)] = anchor if anchor in roots else merged[row]
    is_unanchored = (merged != anchor) & (tile["blocks"][0].as_py() > 1)
    return columns | {"merged": merged, "strays": is_unanchored}
