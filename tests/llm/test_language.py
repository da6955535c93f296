"""Tests for language identification, with code lengths checked against a reference PPM coder."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_df, with_conflicting_columns
from tweetloom.llm import queries
from tweetloom.llm.columnar import text_bytes
from tweetloom.llm.context_tree import ContextTree, extract_ngrams
from tweetloom.llm.language import fit_languages, identify_languages
from tweetloom.llm.tables import read_corpus_table

LABELLED_SCHEMA = "text string, lang string"


def _grams(texts: list[str], order: int) -> np.ndarray:
    return extract_ngrams(*text_bytes(pa.array(texts)), order)


def _reference_bits(train_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(doc: str):
        padded = b"\xff" * order + doc.encode()
        for pos in range(order, len(padded)):
            yield padded[pos], [
                padded[pos - length : pos] for length in range(order, -1, -1)
            ]

    context_counts = defaultdict(Counter)
    for byte, contexts in (pair for doc in train_texts for pair in iter_contexts(doc)):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_reference_coder(order):
    rng = random.Random(order)
    train_texts = [
        "".join(rng.choices("ab cé", k=rng.randrange(60))) for _ in range(30)
    ]
    tree = ContextTree(*np.unique_counts(_grams(train_texts, order)), order)
    for text in (train_texts[0], "abé cabz\0😀 ba", "q"):
        bits = tree.code_lengths(_grams(["", text, ""], order)).sum()
        assert bits == pytest.approx(_reference_bits(train_texts, text, order))


@pytest.mark.parametrize("context", [b"abr", b"zbr", b"zza", b"zzz"])
def test_probabilities_sum_to_one(context):
    tree = ContextTree(*np.unique_counts(_grams(["abracadabra", "barbara"], 3)), 3)
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir)
    rows = predictions.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) > 0.98
    assert all(0 < row.score <= 1 for row in rows)


def test_handles_edge_cases(spark, strained):
    train_rows = [("aaa ab", "a"), ("aaa ab", "a"), ("aaa ab", "twin"), ("ééé éb", "e")]
    train_rows += [(None, "none"), ("", "empty"), ("zzz", None)]
    models = fit_languages(
        with_conflicting_columns(make_df(spark, train_rows, LABELLED_SCHEMA))
    )
    assert list(models.counts) == ["a", "e", "twin"]
    mixed_language_text = "aaa ab " * 100_000 + "ééé éb " * 300_000
    texts = ["aaa", "éé", "éé", None, "", "12 + 3 😀", mixed_language_text]
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, enumerate(texts))), models
    )
    rows = predictions.orderBy("doc_id").select("lang_pred", "score").collect()
    assert [row.lang_pred for row in rows] == ["a", "e", "e", "und", "und", "und", "e"]
    assert [row.score for row in rows] == pytest.approx(
        [0.5, 1, 1, 0, 0, 0, 1], abs=0.01
    )


def test_training_sample_respects_byte_limit(spark):
    texts = [(f"text {i:05}", "a") for i in range(500)] + [("long " * 1000, "a")]
    models = fit_languages(make_df(spark, texts, LABELLED_SCHEMA), sample_bytes=1000)
    assert models.counts["a"][1].sum() == 1000


def test_handles_empty_inputs(spark):
    models = fit_languages(make_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_df(spark, [(1, "text")]), models).first()[2:] == (
        "und",
        0,
        None,
    )
    assert identify_languages(make_df(spark, []), models).collect() == []
