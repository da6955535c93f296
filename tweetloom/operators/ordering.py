"""Top-N, deduplication and row numbering without sorting a whole table or hot key in one task."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tweetloom.operators.skew import HotKeys, hot_keys
from tweetloom.sources.files import unique_name
from tweetloom.sources.scratch import stash, stash_with_metrics

Order = Sequence[Column | str]
Lags = Mapping[str, tuple[str, int]]

# Maximum number of 64-bit words in the broadcast bitmap of duplicate keys.
_REPEAT_WORDS = 500_000


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_col`.

    Spark plans this as a window group limit on both sides of the shuffle, so no task emits more
    than `count` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key; see `top_per_key`."""
    rank_col = unique_name("place")
    return top_per_key(rows, keys, order, 1, rank_col).drop(rank_col)


def without_repeats(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate like `first_per_key`, for wide rows that are cheap to rescan and mostly unique.

    A first pass flags duplicate keys in a bounded-size bitmap, and only flagged rows are shuffled.
    A false positive from a hash collision shuffles extra rows but does not affect the result.
    """
    hash_col, word_col, bits_col = (
        unique_name(label) for label in ("hashed", "word", "bits")
    )
    hashed = rows.withColumn(hash_col, xxhash64(*keys))
    word_index = pmod(shiftright(hash_col, 6), lit(_REPEAT_WORDS)).alias(word_col)
    bit_index = col(hash_col).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    duplicate_hashes = hashed.groupBy(hash_col).count().filter(col("count") > 1)
    words = duplicate_hashes.groupBy(word_index).agg(bit_or(bit_mask).alias(bits_col))
    bitmap, metrics = stash_with_metrics(words, "repeated-keys")
    if not metrics["rows"]:
        return rows
    joined = hashed.select("*", word_index).join(broadcast(bitmap), word_col, "left")
    is_flagged = bit_get(bits_col, bit_index).eqNullSafe(1)
    unique, flagged = (
        joined.filter(cond).select(*rows.columns) for cond in (~is_flagged, is_flagged)
    )
    return unique.union(first_per_key(flagged, keys, order))


def top_rows(
    rows: DataFrame, order: Order, count: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `count` rows, numbered from 1. Only these go to a single partition."""
    top_n = rows.orderBy(*order).limit(count)
    return top_n.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows_by_block(
    rows: DataFrame,
    block: Column,
    row_index: Column,
    name: str,
    group_keys: Sequence[str] = (),
    few_blocks: bool = False,
) -> DataFrame:
    """Number rows from 1, given ordered blocks and a consecutive `row_index` within each block.

    A block holds one task's rows, so the offset table has one row per task and per value of
    `group_keys`, which must have low cardinality. Set `few_blocks` to broadcast that table.
    """
    indexed = rows.withColumns({"_block": block, "_serial": row_index})
    block_stats = indexed.groupBy(*group_keys, "_block").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy("_block")
    )
    join_key = struct(*group_keys, "_block").alias("_part")
    offsets = block_stats.select(
        join_key, (running_total - col("last")).alias("_offset")
    )
    if few_blocks:
        offsets = broadcast(offsets)
    joined = indexed.select("*", join_key).join(offsets, "_part")
    return joined.select(*rows.columns, (col("_serial") + col("_offset")).alias(name))


def number_rows(
    rows: DataFrame, order: Order, name: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 using a distributed sort, restarting per low-cardinality `group_keys`."""
    indexed = rows.orderBy(*group_keys, *order).withColumns(
        {"_task": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    # The sort produces at most one block per shuffle partition.
    blocks = stash(indexed, "sorted")
    numbered = number_rows_by_block(
        blocks, col("_task"), col("_row"), name, group_keys, few_blocks=True
    )
    return numbered.drop("_task", "_row")


def number_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    hot: HotKeys | None = None,
    lags: Lags | None = None,
) -> DataFrame:
    """Number each key's rows from 1, using a window or, for hot keys, a distributed sort.

    `lags` defines lag columns as {name: (column, offset)}. Each holds the value of `column` from
    `offset` rows earlier within the key; a negative offset acts as a lead.
    """
    return reduce(
        DataFrame.unionByName,
        _number_cold_and_hot_rows(rows, keys, order, name, hot, lags or {}),
    )


def paginate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    page_size: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Split each key's rows into pages: (keys, page_no, page), with the other columns in `page`."""
    if page_size < 1:
        raise ValueError("a page must hold at least one row")
    item = struct("place", *rows.drop(*keys).columns)
    page_no = ceil(col("place") / page_size).cast("int").alias("page_no")
    page = sort_array(collect_list(item)).alias("page")
    # Aggregate cold and hot rows separately so that cold keys reuse the window's partitioning.
    parts = _number_cold_and_hot_rows(rows, keys, order, "place", hot, {})
    return reduce(
        DataFrame.union, (part.groupBy(*keys, page_no).agg(page) for part in parts)
    )


def _number_cold_and_hot_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    hot: HotKeys | None,
    lags: Lags,
) -> Iterator[DataFrame]:
    hot = hot_keys(rows, *keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order)
    window_cols = {name: F.row_number().over(window).cast("bigint")}
    window_cols |= {
        lag_col: lag(*lag_args).over(window) for lag_col, lag_args in lags.items()
    }
    cold_rows, hot_rows = hot.split(rows, keys)
    yield cold_rows.withColumns(window_cols)
    if not hot:
        return

    hot_rows = numbered = number_rows(hot_rows, order, name, keys)
    for lag_col, (column, offset) in lags.items():
        row_key = struct(*keys, name).alias("_at")
        shifted_key = struct(*keys, (col(name) + offset).alias(name)).alias("_at")
        shifted = numbered.select(shifted_key, col(column).alias(lag_col))
        hot_rows = (
            hot_rows.select("*", row_key).join(shifted, "_at", "left").drop("_at")
        )
    yield hot_rows
