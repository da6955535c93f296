"""Test incremental token counts against a full re-encoding of the edited text."""

import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import make_df, random_words, with_conflicting_columns
from tweetloom.llm.token_counts import (
    Segmenter,
    TokenTree,
    apply_edits,
    count_tokens,
    read_ranks,
)

EDITS_SCHEMA = (
    "text string, edits array<struct<start: int, end: int, replacement: string>>"
)

# The pre-tokenization regex, as originally published.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> dict:
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole_count(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("segment_chars", [1, 4, 40])
def test_counts_match_full_encoding_after_random_edits(
    ranks, whole_count, segment_chars
):
    rng = random.Random(segment_chars)
    segmenter = Segmenter(ranks, segment_chars)
    fragments = [*"   \n\n\t\r'st1.é😀  \x1c\x85", "the", "ing", "'ll", " of"]
    for _ in range(20):
        text, tree = "", TokenTree.of([])
        for _ in range(100):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 0, 1, 2, 5, 300]), len(text))
            replacement = "".join(
                rng.choices(fragments, k=rng.choice([0, 1, 1, 3, 90]))
            )
            text = text[:start] + replacement + text[end:]
            tree.replace(start, end, text, segmenter)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), whole_count(text))


def test_handles_long_whitespace_runs(ranks, whole_count):
    segmenter = Segmenter(ranks, 256)
    text = "\n" * 150_001 + "a  \x1cb"
    assert segmenter.segments(text) == [(len(text), whole_count(text))]
    assert segmenter.segments(" " * 2_000_000 + "x") == [(2_000_001, 2_000_000)]


def test_handles_edge_case_rows_and_edits(spark, ranks, whole_count, tmp_path):
    long_text = " ".join(random_words(1, 300_000))
    cases = [
        ("one two", [(3, 4, ""), (0, 0, "any")], "anyonetwo"),
        (
            "one two",
            [(-5, 3, None), (99, 2, "!"), None, (None, 1, "x"), (1, None, "_")],
            " _two!",
        ),
        ("<|endoftext|>", None, "<|endoftext|>"),
        ("gone", [(0, 99, "")], ""),
        ("", [(0, 0, "new text")], "new text"),
        (None, [(0, 0, "x")], None),
        (
            long_text,
            [(900_000, 900_003, " 😀 ")],
            long_text[:900_000] + " 😀 " + long_text[900_003:],
        ),
    ] * 2
    documents_df = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], EDITS_SCHEMA)
    )
    count_tokens(documents_df, ranks).coalesce(1).write.parquet(
        str(tmp_path / "counted")
    )
    counted_df = spark.read.parquet(str(tmp_path / "counted")).withColumn(
        "before", col("n_tokens")
    )
    edited_df = apply_edits(counted_df, "edits", ranks)
    assert edited_df.select("before", "text", "n_tokens").collect() == [
        (whole_count(before), after, whole_count(after)) for before, _, after in cases
    ]
    assert edited_df.agg(F.max("reencoded_chars")).first()[0] < 600


def test_rejects_stale_token_tree(spark, ranks):
    counted_df = count_tokens(make_df(spark, [("old", [])], EDITS_SCHEMA), ranks)
    with pytest.raises(PythonException, match="has changed"):
        apply_edits(
            counted_df.withColumn("text", lit("newer")), "edits", ranks
        ).collect()


def test_empty_table(spark, ranks):
    counted_df = count_tokens(make_df(spark, [], EDITS_SCHEMA), ranks)
    assert apply_edits(counted_df, "edits", ranks).collect() == []
