"""Detect and remove benchmark contamination in a corpus.

Each partition is split into shards of whole documents, without a shuffle. A word-level FM-index is
built for each shard and used to search for and locate every benchmark window (word n-gram).

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    encode,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tweetloom.llm.columnar import (
    to_list_array,
    to_struct_array,
    list_offsets,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
    make_text_udf,
    with_struct_fields,
)
from tweetloom.llm.fm_index import END, PADDING, FmIndex
from tweetloom.llm.words import ALPHANUMERIC, TokenBatch, split_words
from tweetloom.sources.scratch import IterationCheckpoint, stash_with_metrics

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_SCHEMA}, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate documents with the spans of `text` that match windows of `benchmark` (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Adds or
    replaces these columns: `n_words`; `n_hit`, the number of words covered by a match; `spans`,
    the runs of matched words as UTF-8 byte offsets; and `item_ids`, the sorted matching item IDs.

    All rows are preserved and evaluated independently. Null and empty texts have no words. Items
    are deduplicated, and those with a null ID are matched but omitted from `item_ids`. The
    benchmark is broadcast in blocks of about `block_bytes`. Each block requires a pass over the
    corpus, and the last two checkpoints remain on disk.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    items, metrics = stash_with_metrics(
        benchmark.select(col("item_id").cast("string"), "text").distinct(),
        "benchmark",
        bytes=F.sum(octet_length("text")),
    )
    num_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)
    annotated = documents.withColumns(
        {
            "spans": array().cast(_SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    checkpoint = IterationCheckpoint("partly-searched")
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        search_udf = _make_search_udf(block_items, window, shard_bytes)
        annotated = checkpoint.save(annotated)[0] if block else annotated
        annotated = with_struct_fields(
            annotated, search_udf("text", "spans", "item_ids")
        )
    return annotated


def remove_spans(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Remove the `spans` reported by `find_contamination` from the text, preserving nulls."""

    def strip_spans(data: Column) -> Column:
        starts = concat(array(lit(0)), transform(spans, lambda span: span["end"]))
        ends = concat(transform(spans, lambda span: span["start"]), array(length(data)))
        segments = zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    # Wrap the text in a single-element array so it is encoded once rather than once per segment.
    return when(
        isnotnull(text), transform(array(encode(text, "UTF-8")), strip_spans)[0]
    )


def _make_search_udf(
    items: DataFrame, window: int, shard_bytes: int
) -> Callable[..., Column]:
    """Create a UDF that searches for `items` and merges the matches with those of earlier passes."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    def setup() -> Callable[..., pa.Array]:
        window_index = _WindowIndex(broadcast_items.value, window)

        def search_shard(
            texts: pa.Array, spans: pa.Array, item_ids: pa.Array
        ) -> pa.Array:
            words = split_words(texts, ALPHANUMERIC)
            window_ids, doc_indices, starts = window_index.occurrences(words)
            n_hit, merged_spans = _merge_spans(
                words, starts, starts + window_index.lengths[window_ids], spans
            )
            return to_struct_array(
                n_words=np.diff(words.bounds),
                n_hit=n_hit,
                spans=merged_spans,
                item_ids=_merge_item_ids(
                    *window_index.items(window_ids, doc_indices), item_ids
                ),
            )

        return search_shard

    return make_text_udf(setup, _MATCHES_SCHEMA, shard_bytes)


class _WindowIndex:
    """Inverted index from distinct windows to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        lengths = np.minimum(np.diff(words.bounds), window)
        window_counts = np.where(lengths > 0, np.diff(words.bounds) - lengths + 1, 0)
        item_indices = segment_ids(lengths_to_offsets(window_counts))
        positions = ranges(words.bounds[:-1] + lengths, window_counts)[
            :, None
        ] + np.arange(-window, 0)
        in_bounds = positions >= words.bounds[item_indices, None]
        phrases = np.where(in_bounds, words.ids[np.maximum(positions, 0)], PADDING)

        phrase_keys = phrases.view(f"V{phrases.itemsize * window}").ravel()
        _, first_indices, inverse, counts = np.unique(phrase_keys, True, True, True)
        self._phrases = phrases[first_indices]
        self._vocabulary = words.vocabulary
        self._items = item_indices[np.argsort(inverse)]
        self._item_offsets = lengths_to_offsets(counts)
        self._item_ids = items["item_id"].combine_chunks()
        self.lengths = lengths[item_indices[first_indices]]

    def occurrences(
        self, words: TokenBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window ID, document index and first word index of each match in a shard."""
        index = FmIndex(np.insert(words.ids + 1, words.bounds[1:], END))
        symbols = (
            pc.index_in(self._vocabulary, words.vocabulary).fill_null(-1).to_numpy() + 1
        )
        phrases = np.append(symbols, PADDING)[self._phrases]
        candidates = np.flatnonzero((phrases != END).all(axis=1))
        first_rows, counts = index.search(phrases[candidates])
        positions = index.locate(ranges(first_rows, counts))
        doc_indices = np.searchsorted(
            words.bounds[1:] + np.arange(len(words.bounds) - 1), positions
        )
        return np.repeat(candidates, counts), doc_indices, positions - doc_indices

    def items(
        self, window_ids: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map matched windows to parallel arrays of document indices and benchmark item IDs."""
        doc_indices, window_ids = np.unique([doc_indices, window_ids], axis=1)
        counts = np.diff(self._item_offsets)[window_ids]
        item_indices = self._items[ranges(self._item_offsets[window_ids], counts)]
        return np.repeat(doc_indices, counts), self._item_ids.take(item_indices)


def _merge_spans(
    words: TokenBatch, starts: np.ndarray, ends: np.ndarray, prev_spans: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent spans; return each document's matched word count and spans."""
    doc_starts = words.text_starts[segment_ids(list_offsets(prev_spans))]
    prev_starts, prev_ends = (
        doc_starts + field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    starts = np.sort(np.r_[starts, np.searchsorted(words.starts, prev_starts)])
    ends = np.sort(np.r_[ends, np.searchsorted(words.starts, prev_ends)])

    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] > doc_indices[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_indices = doc_indices[is_boundary[:-1]]
    offsets, doc_starts = (
        np.searchsorted(starts, words.bounds),
        words.text_starts[doc_indices],
    )
    spans = to_struct_array(
        start=words.starts[starts] - doc_starts, end=words.ends[ends - 1] - doc_starts
    )
    return segment_sums(ends - starts, offsets), to_list_array(spans, offsets)


def _merge_item_ids(
    doc_indices: np.ndarray, item_ids: pa.Array, prev_item_ids: pa.Array
) -> pa.Array:
    all_doc_indices = np.r_[doc_indices, segment_ids(list_offsets(prev_item_ids))]
    all_item_ids = pa.concat_arrays(
        [ids.cast(pa.string()) for ids in (item_ids, prev_item_ids.flatten())]
    )
    pairs = pa.table({"text": all_doc_indices, "id": all_item_ids}).drop_null()
    distinct_pairs = pairs.group_by(["text", "id"], use_threads=False).aggregate([])
    sorted_pairs = distinct_pairs.sort_by([("text", "ascending"), ("id", "ascending")])
    offsets = np.searchsorted(
        sorted_pairs["text"].to_numpy(), np.arange(len(prev_item_ids) + 1)
    )
    return to_list_array(sorted_pairs["id"].combine_chunks(), offsets)
