"""Mix sources to target weights, with a cap on the number of epochs per source.

Targets are allocated by capped water-filling: sources whose weighted share exceeds the cap are
clamped to it, and the shortfall is redistributed by weight until all targets are feasible. Each
document is then included once per full epoch of its source's target. For the fractional epoch,
documents are sampled in a seeded random order until their total size is closest to the remainder,
so each source misses its target by at most half a document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tweetloom.operators.ordering import number_rows
from tweetloom.operators.skew import HotKeys, fits_broadcast, hot_keys, salted_join
from tweetloom.sources.files import unique_name
from tweetloom.sources.scratch import stash, stash_with_metrics

# Each source's sizes are aggregated into 2 ** _RANGE_BITS hash ranges; only one needs sorting.
_RANGE_BITS = 12


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sources = stash(documents.select("source").distinct(), "source-names")
    numbered = number_rows(sources, [asc_nulls_last("source")], "place")
    weight = get(
        lit(list(map(float, cycle))), ((col("place") - 1) % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    max_epochs: float = 3,
    budget_ratio: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` and `repeats`, and its source's `source_size` and `target`.

    Existing columns with those names are replaced. Targets sum to `budget_ratio` times the total
    size, or less if every source reaches `max_epochs` first. `weights` is (source, weight); weights
    for duplicate sources are summed, and sources without a positive weight get zero repeats. A null
    source is treated as a regular source, and a null size as 0.

    The sampling hash depends only on `seed`, `doc_id` and size, so results are deterministic
    regardless of partitioning. Rows of a source with the same id and size are sampled together.
    """
    size = coalesce(size, lit(0)).cast("bigint")
    # Wrap the source in a struct to make the join null-safe.
    source_key = struct("source")
    row_hash = xxhash64(lit(seed), "doc_id", "size")
    sized = documents.withColumn("size", size)
    hashes = stash(
        sized.select(source_key.alias("key"), row_hash.alias("draw"), "size"), "draws"
    )

    totals = hashes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    source_weights = weights.groupBy(source_key.alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources, metrics = stash_with_metrics(
        totals.join(source_weights, "key", "left"),
        "sources",
        total=F.sum("source_size"),
    )
    can_broadcast = fits_broadcast(metrics["rows"])
    hot_sources = (
        HotKeys() if can_broadcast else hot_keys(sources, "key", count=F.sum("n"))
    )

    def join_on_source(
        df: DataFrame, lookup: DataFrame, salt_col: Column | str
    ) -> DataFrame:
        lookup = broadcast(lookup) if can_broadcast else lookup
        return salted_join(
            df, lookup, lookup.columns[0], spread=[salt_col], hot=hot_sources
        )

    targets = _allocate_source_targets(
        sources, budget_ratio * (metrics["total"] or 0), max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = targets.withColumns(
        {"epochs": epochs, "quota": col("target") - epochs * col("source_size")}
    )
    cutoffs = _sampling_cutoffs(hashes, quotas.select("key", "quota"), join_on_source)
    plans = quotas.join(cutoffs, "key", "left").select("key", struct("*").alias("plan"))

    key_col = unique_name("key")
    plan_col = unique_name("plan")
    joined = join_on_source(
        sized.withColumn(key_col, source_key),
        stash(plans, "mix").toDF(key_col, plan_col),
        row_hash,
    )
    plan = col(plan_col)
    is_sampled = (_hash_range(row_hash) < plan["last_range"]) | (
        row_hash <= plan["last_draw"]
    )
    repeats = (plan["epochs"] + when(is_sampled, 1).otherwise(0)).cast("int")
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "repeats": repeats,
    }
    return joined.withColumns(new_columns).drop(key_col, plan_col)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each row from `mix_sources` into `repeats` copies, numbered by `epoch`."""
    selected = mixed.filter(col("repeats") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(1), "repeats")))


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add `target`: the source's weight times a common scale factor, capped at `max_epochs`."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        below_cap = scale * weight < cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(~below_cap, cap)), F.sum(when(below_cap, weight))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(scale * weight, cap))
        scale = next_scale


def _hash_range(row_hash: Column | str) -> Column:
    return shiftright(row_hash, 64 - _RANGE_BITS)


def _sampling_cutoffs(
    hashes: DataFrame, quotas: DataFrame, join_on_source: Callable
) -> DataFrame:
    """Find the hash range (`last_range`) and hash (`last_draw`) where each source's quota ends."""
    bucketed = hashes.withColumn("range", _hash_range("draw"))
    ranges = join_on_source(
        _cumulative_sizes(bucketed, ["key"], "range"), quotas, "range"
    )
    remaining = col("quota") - col("before")
    last_ranges = ranges.filter((remaining > 0) & (remaining <= col("size"))).select(
        "key", col("range").alias("last_range"), remaining.alias("left")
    )
    with_last_range = join_on_source(
        bucketed, stash(last_ranges, "last-ranges"), "draw"
    )
    return (
        _cumulative_sizes(
            with_last_range.filter("range = last_range"), last_ranges.columns, "draw"
        )
        .groupBy(*last_ranges.columns)
        .agg(
            expr("max(draw) FILTER (WHERE before + size / 2 < left)").alias("last_draw")
        )
    )


def _cumulative_sizes(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Sum `size` by `keys` and `order`, and add the exclusive running total per key as `before`."""
    totals = df.groupBy(*keys, order).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy(*keys).orderBy(order))
    return totals.withColumn("before", running_total - col("size"))
