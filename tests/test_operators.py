"""Tests for generic operators: correctness against pure Python and partition balance under skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tests.builders import make_word_list
from tests.support import assert_same_rows, column_of, collect_rows
from tweetloom.operators import ordering, skew
from tweetloom.operators.phrases import find_phrases
from tweetloom.operators.ranges import range_join

pytestmark = pytest.mark.usefixtures("strained")


@pytest.fixture
def facts(spark):
    """Skewed DataFrame: 900 rows with key "hot", 50 with a null key and 50 with unique keys."""
    key = when(col("id") < 900, "hot").when(col("id") >= 950, col("id").cast("string"))
    return spark.range(1000).select(
        key.alias("key"), (col("id") * 37 % 1000).alias("value")
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_removes_duplicates_regardless_of_bitmap_size(facts, monkeypatch, words):
    monkeypatch.setattr(ordering, "_REPEAT_WORDS", words)
    min_by_key = {}
    for key, value in facts.collect():
        min_by_key[key] = min(value, min_by_key.get(key, value))
    actual = ordering.without_repeats(facts, ["key"], ["value"]).collect()
    assert Counter(map(tuple, actual)) == Counter(min_by_key.items())


def test_hot_keys_detects_keys_above_threshold(facts):
    def collect_hot_keys(**kwargs) -> set:
        return set(
            column_of(skew.hot_keys(facts, "key", **kwargs).split(facts, ["key"])[1])
        )

    assert collect_hot_keys() == {"hot", None}
    assert collect_hot_keys(above=50) == {"hot"}
    assert not skew.hot_keys(facts, "key", above=900)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_salts_any_number_of_hot_keys(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", broadcast_rows)
    key = when(col("id") < 50_000, col("id") % 5000).otherwise(col("id"))
    df = spark.range(50_100).select(key.alias("key"), col("id").alias("salt"))
    hot_keys = skew.hot_keys(df, "key")
    assert [part.count() for part in hot_keys.split(df, ["key"])] == [100, 50_000]
    assert (
        hot_keys.with_salts(df, ["key"], "salts").filter("salts > 1").count() == 50_000
    )
    joined = skew.salted_join(
        df, df.groupBy("key").count(), "key", spread=["salt"], hot=hot_keys
    )
    assert joined.agg(F.sum("count"), count_distinct("salt")).first() == (
        500_100,
        50_100,
    )


def test_salt_count_is_capped_at_key_row_count(facts):
    hot_keys = skew.hot_keys(
        facts.filter("key = '999'"), "key", size=count("*") * 10**9
    )
    assert list(hot_keys.inline.values()) == [1]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("950", 3), (None, 4)], ["key", "x"]
    )
    salted = skew.salted_join(facts, lookup, "key", how, spread=["value"])
    assert_same_rows(collect_rows(salted), collect_rows(facts.join(lookup, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(facts):
    joined = skew.salted_join(
        facts, facts.groupBy("key").count(), "key", spread=["value"]
    )
    partition_sizes = Counter(column_of(joined.select(spark_partition_id(), "count")))
    assert max(partition_sizes.values()) < 350


def test_merge_by_key_matches_single_stage_aggregation(facts):
    agg_exprs = [sort_array(flatten(collect_list("values"))).alias("values")]
    partials = facts.select("key", array("value").alias("values"))
    merged = skew.merge_by_key(partials, ["key"], agg_exprs, ["values"], volume=lit(8))
    assert_same_rows(
        collect_rows(merged), collect_rows(partials.groupBy("key").agg(*agg_exprs))
    )


@pytest.mark.parametrize(("rows", "row_bytes"), [(900, 3_000_000), (3, 10**9)])
def test_merge_by_key_fails_fast_when_group_exceeds_row_size_limit(
    spark, rows, row_bytes
):
    partials = spark.range(rows).withColumn("key", lit("hot"))
    with pytest.raises(ValueError, match="pages or cells"):
        skew.merge_by_key(
            partials, ["key"], [F.max("id")], ["id"], volume=lit(row_bytes)
        )


def test_top_per_key_applies_limit_before_shuffle(facts, capsys):
    top_rows = ordering.top_per_key(facts, ["key"], [desc("value")], 2)
    assert Counter(column_of(top_rows)).most_common(3)[2][1] == 1
    top_rows.explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rows_are_numbered_across_partitions(facts):
    numbered = collect_rows(ordering.number_rows(facts, [desc("value")], "no"))
    assert sorted((row["no"], row["value"]) for row in numbered) == [
        (i, 1000 - i) for i in range(1, 1001)
    ]


def test_row_number_lag_and_lead_within_hot_and_regular_keys(facts):
    groups = defaultdict(list)
    for row in collect_rows(facts):
        groups[row["key"]].append(row["value"])
    expected = []
    for key, values in groups.items():
        padded = [None, *sorted(values), None]
        for i, (lag, value, lead) in enumerate(
            zip(padded, padded[1:], padded[2:]), start=1
        ):
            expected.append(
                {"key": key, "value": value, "no": i, "lag": lag, "lead": lead}
            )
    lags = {"lag": ("value", 1), "lead": ("value", -1)}
    numbered = ordering.number_within(facts, ["key"], ["value"], "no", lags=lags)
    assert_same_rows(collect_rows(numbered), expected)


def test_range_join_matches_brute_force(spark, capsys):
    rng = random.Random(1)
    values = [-(2**63), 2**63 - 1, 0, -1, 15, 16, 17, 255, 256]
    values += [rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63, 2)]
    ranges = [(low, high) for low in values for high in values] + [(None, 5), (5, None)]
    joined = range_join(
        spark.createDataFrame([(value,) for value in [*values, None]], "at bigint"),
        spark.createDataFrame(ranges, "low bigint, high bigint"),
        {"at": ("low", "high")},
        spread=["at"],
    )
    expected = [
        (x, low, high) for x in values for low, high in ranges[:-2] if low <= x <= high
    ]
    assert sorted(map(tuple, joined.collect())) == sorted(expected)
    joined.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_range_join_balances_skewed_cell_with_many_narrow_ranges(spark, monkeypatch):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 0)
    points = spark.range(9000).selectExpr("id AS time", "if(id % 3 = 0, id, 7) AS user")
    ranges = spark.range(3000).selectExpr(
        "0L AS since", "9000L AS until", "id AS low", "id AS high"
    )
    bounds = {"time": ("since", "until"), "user": ("low", "high")}
    joined = range_join(points, ranges, bounds, spread=["time"])
    partition_sizes = Counter(column_of(joined.select(spark_partition_id())))
    assert partition_sizes.total() == 7000
    assert max(partition_sizes.values()) < 2500


@pytest.mark.parametrize("max_inline", [100, 1])
def test_word_list_filtering_is_independent_of_inline_threshold(spark, max_inline):
    animals = make_word_list(spark, "cat", "cat", "dog", max_inline=max_inline)
    texts = [
        (1, ["Dog", "sun", "cat", "Dog"]),
        (2, []),
        (3, ["moon"]),
        (4, ["cat"] * 20),
    ]
    df = spark.createDataFrame(texts, "id int, items array<string>")

    def filter_items(keep_listed):
        filtered = animals.sift(df, "id", col("items"), "kept", keep_listed)
        return column_of(filtered.orderBy("id").select("kept"))

    assert filter_items(True) == [["Dog", "cat", "Dog"], [], [], ["cat"] * 20]
    assert filter_items(False) == [["sun"], [], ["moon"], []]
    words = df.select(explode("items").alias("item"), "id")
    unlisted = animals.exclude(words, "item", ["id"])
    assert sorted(column_of(unlisted)) == ["Dog", "Dog", "moon", "sun"]


def test_find_phrases_matches_substring_search(spark):
    rng = random.Random(6)

    def make_random_text(length_bound):
        return "".join(rng.choices("abA 😀\0", k=rng.randrange(1, length_bound)))

    texts = [
        (rng.choice("xxxyt"), text_id, make_random_text(20)) for text_id in range(60)
    ]
    phrases = sorted({(rng.choice("xxxyp"), make_random_text(4)) for _ in range(40)})
    actual = find_phrases(
        spark.createDataFrame(texts, ["key", "id", "content"]),
        spark.createDataFrame(phrases, ["key", "phrase"]),
        "key",
        spread=["id"],
    )
    assert sorted(actual.collect()) == sorted(
        (key, text_id, phrase)
        for key, text_id, text in texts
        for phrase_key, phrase in phrases
        if phrase_key == key and phrase in text
    )
