"""Tests for the FM-index and benchmark decontamination, checked against brute-force scans."""

import random
import re
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    make_df,
    random_words,
    reference_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tweetloom.llm import queries
from tweetloom.llm.decontamination import find_contamination, remove_spans
from tweetloom.llm.fm_index import END, PADDING, FmIndex
from tweetloom.sources.scratch import scratch_folder

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("symbols", "sample_every"), [(1, 16), (3, 1), (4, 5), (70, 16)]
)
def test_fm_index_locates_every_occurrence(symbols, sample_every):
    rng = random.Random(symbols)
    text = [*rng.choices(range(symbols + 1), [1] + [8] * symbols, k=1280), END]
    patterns = [text[pos : pos + rng.randint(1, 6)] for pos in range(0, 1200, 17)]
    patterns = [p for p in patterns if END not in p] + [[1, symbols] * 3]
    index = FmIndex(np.array(text), sample_every)
    matches = index.search(np.array([[PADDING] * (6 - len(p)) + p for p in patterns]))
    for pattern, start, count in zip(patterns, *matches):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = reference_rows(sample_dir, "benchmark_contamination")
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (300, 100)]
)
def test_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    texts = [random_words(i, i % 60, vocabulary=7) for i in range(120)]
    items = [random_words(-i, 2 + i % 6, vocabulary=8) for i in range(200, 220)]
    expected = []
    for words in texts:
        hits, item_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(len(item), 4)
            windows = [item[pos : pos + width] for pos in range(len(item) - width + 1)]
            for pos in (
                pos for pos in range(len(words)) if words[pos : pos + width] in windows
            ):
                hits.update(range(pos, pos + width))
                item_ids.add(str(item_id))
        remaining = [word for pos, word in enumerate(words) if pos not in hits]
        expected.append(
            (
                len(hits),
                sorted(item_ids),
                sum(pos - 1 not in hits for pos in hits),
                remaining,
            )
        )

    documents = make_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, enumerate(map(", ".join, items)), BENCHMARK_SCHEMA)
    result_df = find_contamination(documents, benchmark, 4, shard_bytes, block_bytes)
    rows = result_df.withColumn("rest", remove_spans()).orderBy("doc_id").collect()
    assert [
        (r.n_hit, r.item_ids, len(r.spans), r.rest.split()) for r in rows
    ] == expected


def test_multi_block_search_retains_only_two_scratch_copies(spark):
    def list_scratch_copies() -> set[Path]:
        return set(Path(scratch_folder(spark)).glob("partly-searched*"))

    items = [(i, f"item {i}") for i in range(5)]
    initial_copies = list_scratch_copies()
    documents = make_df(spark, [(1, "item 0 and item 3")])
    result_df = find_contamination(
        documents, make_df(spark, items, BENCHMARK_SCHEMA), block_bytes=6
    )
    assert result_df.first().item_ids == ["0", "3"]
    assert len(list_scratch_copies() - initial_copies) == 2


def test_handles_edge_cases(spark):
    items = [
        (10, "Élan vital"),
        (9, "élan VITAL"),
        (9, "élan vital"),
        (11, "élan vital"),
    ]
    items += [(None, "nameless"), (1, None), (2, "?!"), (3, "la " * 12)]
    cases = [
        ("né: élan-Vital, ça", (4, 2, ["11", "9"], "né: , ça")),
        ("élan", (1, 0, [], "élan")),
        ("vital nameless", (2, 1, [], "vital ")),
        (None, (0, 0, [], None)),
        ("", (0, 0, [], "")),
        ("la " * 9, (9, 0, [], "la " * 9)),
        ("so " + "la " * 200_000 + "ti", (200_002, 200_000, ["3"], "so  ti")),
    ] * 2
    documents = with_conflicting_columns(
        make_df(spark, [(None, text) for text, _ in cases])
    ).coalesce(1)
    result_df = find_contamination(
        documents, with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))
    )
    rows = result_df.select("n_words", "n_hit", "item_ids", remove_spans()).collect()
    assert rows == [expected for _, expected in cases]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_df(spark, [(1, "a b"), (2, None)]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert result_df.select("n_words", "n_hit").collect() == [(2, 0), (0, 0)]


def test_searches_corpus_once_without_shuffle(spark, capsys):
    result_df = find_contamination(
        make_df(spark, [(1, "a")]), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    )
    result_df.filter("n_hit = 0").explain()
    assert re.findall("ArrowEvalPython|Exchange", capsys.readouterr().out) == [
        "ArrowEvalPython"
    ]
