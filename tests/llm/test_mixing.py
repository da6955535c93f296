"""Tests for mixing sources to target weights."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import TEXT_WITH_SOURCE_SCHEMA, make_df, with_conflicting_columns
from tweetloom.llm import queries
from tweetloom.llm.mixing import (
    cyclic_weights,
    mix_sources,
    repeat_documents,
    word_count,
)
from tweetloom.llm.tables import read_corpus_table
from tweetloom.operators import skew

WEIGHTS_SCHEMA = "source string, weight double"


def _check_and_get_targets(mixed) -> dict:
    """Return each source's target, asserting it is met to within half its largest document."""
    rows_by_source = defaultdict(list)
    for row in mixed.select(
        "source", "size", "source_size", "target", "repeats"
    ).collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        sampled_size = sum(r.size * r.repeats for r in rows)
        repeats = [r.repeats for r in rows]
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert rows[0].source_size == sum(row.size for row in rows)
        assert max(repeats) <= min(min(repeats) + 1, 3)
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def _make_corpus(spark, **doc_counts: int):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        [(i, "one two", source) for i, source in enumerate(sources)],
        TEXT_WITH_SOURCE_SCHEMA,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_redistributes_excess_until_feasible(
    spark, strained, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", broadcast_rows)
    weights = make_df(
        spark, [("a", 4), ("b", 1), ("b", 1), ("c", 3), ("d", 1)], WEIGHTS_SCHEMA
    )
    # "b" can meet its initial 400-word target, but not its share of the shortfall from "a".
    mixed = mix_sources(
        _make_corpus(spark, a=10, b=90, c=300, d=600), weights, word_count()
    )
    assert _check_and_get_targets(mixed) == pytest.approx(
        {"a": 60, "b": 540, "c": 1050, "d": 350}
    )
    assert repeat_documents(mixed).select("doc_id", "epoch").distinct().count() == 1000


def test_infeasible_budget_is_capped_at_repeat_limit(spark):
    weights = make_df(
        spark, [("a", 1), ("b", -1), ("c", None), ("absent", 9)], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(
        _make_corpus(spark, a=10, b=50, c=50, d=50), weights, word_count(), 2.5
    )
    assert _check_and_get_targets(mixed) == {"a": 50, "b": 0, "c": 0, "d": 0}


def test_sampling_depends_on_seed_not_partitioning(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents")
    mixed = queries.source_mix(spark, sample_dir).join(documents, "doc_id")
    assert sum(_check_and_get_targets(mixed).values()) == pytest.approx(
        mixed.agg(F.sum("size")).first()[0]
    )
    baseline = dict(mixed.select("doc_id", "repeats").collect())
    weights = cyclic_weights(documents)
    for seed in (0, 1):
        resampled = mix_sources(
            documents.repartition(7), weights, word_count(), seed=seed
        )
        assert (dict(resampled.select("doc_id", "repeats").collect()) == baseline) == (
            seed == 0
        )


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "B"),
        (2, "", "B"),
        (3, "a b\vc " * 50_000, "a"),
        (None, "x", "é"),
    ]
    rows += [(5, "x y", None)] * 2
    documents = with_conflicting_columns(make_df(spark, rows, TEXT_WITH_SOURCE_SCHEMA))
    weights = cyclic_weights(documents)
    assert dict(weights.collect()) == {"B": 1, "a": 2, "é": 3, None: 1}
    mixed = mix_sources(documents, weights, word_count())
    assert _check_and_get_targets(mixed) == pytest.approx(
        {"B": 0, "a": 99_990, "é": 3, None: 12}
    )
    assert mixed.filter("key = 'own' AND draw = 'own' AND plan = 'own'").count() == len(
        rows
    )


def test_handles_empty_input(spark):
    empty_df = make_df(spark, [], TEXT_WITH_SOURCE_SCHEMA)
    assert mix_sources(empty_df, cyclic_weights(empty_df), word_count()).collect() == []
