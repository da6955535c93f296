"""Data skew handling: hot key detection, salted joins and two-stage aggregation.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and only based on input size. Joins against an aggregate, and joins that fan out, need salting.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tweetloom.session import shuffle_partitions
from tweetloom.sources.files import unique_name
from tweetloom.sources.scratch import stash_with_metrics

HOT_KEY_ROWS_CONF = "spark.tweetloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Number of bytes that count as one row when key size is measured in bytes.
_BYTES_PER_ROW = 1024

# Maximum number of hot keys to inline in the query plan. Larger sets are stored and joined.
_MAX_INLINE_KEYS = 512

# Maximum number of narrow rows (a few numbers or names each) to broadcast.
_BROADCAST_ROWS = 500_000

# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 16

# Spark's size limit for a single row.
MAX_ROW_BYTES = 2**31


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their salt counts, held `inline` if there are few and otherwise in a `table`.

    Keys are identified by their 64-bit hash; a collision only causes a cold key to be treated as hot.
    """

    inline: Mapping[int, int] = field(default_factory=dict)
    table: DataFrame | None = None
    largest_size: float = 0

    def __bool__(self) -> bool:
        return bool(self.inline) or self.table is not None

    def with_salts(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add column `name` with the salt count for each row's key, which is 1 for cold keys."""
        return self._looked_up(rows, keys, name).withColumn(
            name, coalesce(name, lit(1))
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (cold-key rows, hot-key rows)."""
        salts_col = unique_name("salts")
        annotated = self._looked_up(rows, keys, salts_col)
        is_cold = isnull(salts_col)
        return annotated.filter(is_cold).drop(salts_col), annotated.filter(
            ~is_cold
        ).drop(salts_col)

    def _looked_up(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        if self.table is not None:
            key = unique_name("key")
            join_condition = expr(hash_expr) == col(key)
            return rows.join(self.table.toDF(key, name), join_condition, "left").drop(
                key
            )
        by_salt_count = defaultdict(list)
        for key, salt_count in self.inline.items():
            by_salt_count[salt_count].append(f"{key}L")
        cases = (
            f"IF({hash_expr} IN ({', '.join(hashes)}), {n}, NULL), "
            for n, hashes in by_salt_count.items()
        )
        return rows.withColumn(
            name, expr(f"coalesce({''.join(cases)}CAST(NULL AS INT))")
        )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its measured `row_count` is small enough."""
    return broadcast(rows) if fits_broadcast(row_count) else rows


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast limit."""
    return row_count <= _BROADCAST_ROWS


def hot_keys(
    rows: DataFrame,
    *keys: str,
    count: Column | None = None,
    size: Column | None = None,
    above: int | None = None,
    at_most: float | None = None,
) -> HotKeys:
    """Find the keys whose size exceeds the threshold `above`, which defaults to `hot_key_rows`.

    A key's size is its row count, unless another aggregate is given as `size`. If `rows` is
    pre-aggregated, `count` is the aggregate that gives the original row count. `at_most` is a known
    upper bound on key size; the scan is skipped if it does not exceed the threshold.
    """
    threshold = hot_key_rows(rows.sparkSession) if above is None else above
    if at_most is not None and at_most <= threshold:
        return HotKeys()
    count = F.count("*") if count is None else count
    key_sizes = rows.groupBy(xxhash64(*keys).alias("key")).agg(
        (count if size is None else size).alias("size"), count.alias("count")
    )
    task_count = least(
        col("size") / max(threshold, 1), lit(shuffle_partitions(rows.sparkSession))
    )
    # Round down to a power of two: fewer distinct salt counts keep the inline lookup short.
    salt_count = F.pow(
        2, floor(log2(least(_SALTS_PER_TASK * task_count, "count")))
    ).cast("int")
    hot = key_sizes.filter(col("size") > threshold).select(
        "key", salt_count.alias("salts"), "size"
    )

    top_keys = hot.orderBy(desc("size"), "key").limit(_MAX_INLINE_KEYS + 1).collect()
    largest_size = top_keys[0].size if top_keys else 0
    if len(top_keys) <= _MAX_INLINE_KEYS:
        return HotKeys({row.key: row.salts for row in top_keys}, None, largest_size)
    table, metrics = stash_with_metrics(hot.drop("size"), "hot-keys")
    return HotKeys({}, broadcast_if_small(table, metrics["rows"]), largest_size)


def size_by_bytes(volume: Column) -> Column:
    """Build a `size` aggregate for `hot_keys` that detects skew in row count or byte `volume`."""
    return greatest(F.count("*"), F.sum(volume) / _BYTES_PER_ROW)


def stash_with_hot_keys(
    rows: DataFrame, label: str, *keys: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize a DataFrame that is expensive to recompute, and find its hot keys."""
    materialized, metrics = stash_with_metrics(rows, label)
    return materialized, hot_keys(materialized, *keys, at_most=metrics["rows"])


def hash_salt(salt_count: Column, spread: Sequence[Column | str]) -> Column:
    """Return a salt in [0, `salt_count`) by hashing the `spread` columns.

    The salt is deterministic, so a retried task sends every row to the same partition.
    """
    return pmod(xxhash64(*spread), salt_count).cast("int")


def explode_salts(salt_count: Column) -> Column:
    """Return a generator column that replicates its row for each salt in [0, `salt_count`)."""
    return explode(sequence(lit(0), salt_count - 1))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[Column | str],
    hot: HotKeys | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of `facts` across tasks.

    A hot key's lookup rows are replicated once per few thousand fact rows. Hot keys are detected
    here unless `hot` is given. `spread` lists columns that vary among the fact rows of a key. Set
    `fans_out` if hot keys produce far more output than input, since Spark sizes tasks by their
    input.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot = hot_keys(facts, *keys) if hot is None else hot
    if not hot:
        return facts.join(lookup, keys, how)
    salt = unique_name("salt")
    salted = hot.with_salts(facts, keys, salt).withColumn(
        salt, hash_salt(col(salt), spread)
    )
    if fans_out:
        salted = salted.repartition(shuffle_partitions(facts.sparkSession), *keys, salt)
    replicated = hot.with_salts(lookup, keys, salt).withColumn(
        salt, explode_salts(col(salt))
    )
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def join_both_ends(
    pairs: DataFrame,
    lookup: DataFrame,
    hot: HotKeys,
    how: str = "inner",
    ends: tuple[str, str] = ("uid", "cid"),
    fans_out: bool = False,
) -> DataFrame:
    """Join both endpoints of each pair to `lookup`, using its first column as the join key.

    Every other lookup column `x` is added once per endpoint, as `uid_x` and `cid_x`.
    """
    for end in ends:
        prefixed = lookup.toDF(
            end, *(f"{end}_{column}" for column in lookup.columns[1:])
        )
        pairs = salted_join(
            pairs, prefixed, end, how, spread=ends, hot=hot, fans_out=fans_out
        )
    return pairs


def merge_by_key(
    parts: DataFrame,
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
    order: Sequence[str],
    volume: Column,
) -> DataFrame:
    """Aggregate to one row per key, for results that grow with the group, like concatenated lists.

    `merge_exprs` must reduce rows with the schema of `parts` to one row with the same schema. Hot
    keys are first range-partitioned by `order` and pre-aggregated in parallel, so the final task
    for a key only has to concatenate a few large partial results.

    `volume` is the number of bytes that a part adds to the result. A key that would exceed the row
    size limit raises a ValueError before the shuffle, instead of running an executor out of memory.
    """
    hot = hot_keys(parts, *keys, size=size_by_bytes(volume))
    if hot:
        cold_rows, hot_rows = hot.split(parts, keys)
        max_bytes = hot.largest_size * _BYTES_PER_ROW
        if hot_keys(
            hot_rows, *keys, size=F.sum(volume), above=MAX_ROW_BYTES, at_most=max_bytes
        ):
            raise ValueError(
                f"one ({', '.join(keys)}) has more than fits into a row; use pages or cells"
            )
        partitioned = hot_rows.repartitionByRange(*keys, *order)
        with_partition_id = partitioned.withColumn("piece", spark_partition_id())
        partial_aggs = with_partition_id.groupBy(*keys, "piece").agg(*merge_exprs)
        parts = cold_rows.unionByName(partial_aggs.drop("piece"))
    return parts.groupBy(*keys).agg(*merge_exprs)
