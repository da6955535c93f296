"""Incremental token counting that avoids re-encoding whole documents after edits.

Text is split into segments at pre-token boundaries. BPE merges cannot cross these, so a text's
token count is the sum of its segments' counts. The segments form the leaves of a segment tree. An
edit descends the tree to find the affected segments, re-encodes only those and any neighbours whose
boundary it touches, and updates the sums in their ancestors.
"""

import base64
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame

from tweetloom.llm.columnar import arrow_schema, make_text_udf, with_struct_fields

# Pre-tokenisation pattern used by GPT-2-style byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# With that pattern, whitespace after non-whitespace always ends a pre-token, regardless of context.
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")

# The encoder fails on a very long whitespace run unless it ends the text. A run minus its last
# character is a pre-token, so segments longer than this are split at that point before encoding.
_LONG_SEGMENT = 100_000
_WHITESPACE_RUN_END = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")

_TOKEN_TREE_FIELD = "token_tree struct<chars: array<int>, tokens: array<int>>"
_INDEXED_SCHEMA = f"n_tokens bigint, {_TOKEN_TREE_FIELD}"
_EDITED_SCHEMA = f"text string, n_tokens bigint, n_edits int, reencoded_chars bigint, {_TOKEN_TREE_FIELD}"

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a vocabulary file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Segmenter:
    """Splits text at the first boundary after each `segment_chars` characters and counts tokens."""

    def __init__(self, ranks: Ranks, segment_chars: int):
        self._encoding = tiktoken.Encoding(
            "counts",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._segment_chars = segment_chars

    def segments(self, text: str) -> list[tuple[int, int]]:
        """Return (character count, token count) for each segment."""
        counts, start = [], 0
        while start < len(text):
            boundary = _SEGMENT_BOUNDARY.search(text, start + self._segment_chars)
            end = boundary.start() if boundary else len(text)
            counts.append((end - start, self._count(text[start:end])))
            start = end
        return counts

    def _count(self, segment: str) -> int:
        chunks = (
            _WHITESPACE_RUN_END.split(segment)
            if len(segment) > _LONG_SEGMENT
            else [segment]
        )
        return sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)


class TokenTree:
    """A segment tree of character and token counts, stored as two complete binary trees.

    Node 1 is the root and node `n` has children `2n` and `2n + 1`. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, segments: list[tuple[int, int]]) -> "TokenTree":
        """Build a tree from `segments`, distributing the empty leaves evenly between them."""
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * 2 * num_leaves, [0] * 2 * num_leaves)
        tree._fill(num_leaves, 2 * num_leaves - 1, segments)
        return tree

    def replace(self, start: int, end: int, new_text: str, segmenter: Segmenter) -> int:
        """Update the tree after an edit of characters `start` to `end` produced `new_text`.

        Returns the number of re-encoded characters.
        """
        # A boundary depends on the characters on both sides, so include those adjacent to the edit.
        first, left = self._leaf_at(max(start - 1, 0))
        last, right = self._leaf_at(min(end, max(self.chars[1] - 1, 0)))
        right += self.chars[last] + len(new_text) - self.chars[1]
        segments = segmenter.segments(new_text[left:right])

        # If there are too few leaves, rebalance successively larger subtrees, reusing their counts.
        height = 0
        while len(segments) > last - first + 1:
            if first >> height == 1:
                resized_tree = self.of(segments)
                self.chars, self.tokens = resized_tree.chars, resized_tree.tokens
                return right - left
            height += 1
            low = first >> height << height
            high = last | (1 << height) - 1
            segments = (
                self._segments(low, first)
                + segments
                + self._segments(last + 1, high + 1)
            )
            first, last = low, high
        self._fill(first, last, segments)
        return right - left

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at `position` and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _segments(self, first: int, end: int) -> list[tuple[int, int]]:
        return [
            leaf
            for leaf in zip(self.chars[first:end], self.tokens[first:end])
            if leaf[0]
        ]

    def _fill(self, first: int, last: int, segments: list[tuple[int, int]]) -> None:
        width = last - first + 1
        self.chars[first : last + 1] = self.tokens[first : last + 1] = [0] * width
        for i, (chars, tokens) in enumerate(segments):
            leaf = first + i * width // len(segments)
            self.chars[leaf], self.tokens[leaf] = chars, tokens
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def count_tokens(
    documents: DataFrame, ranks: Ranks, segment_chars: int = 256
) -> DataFrame:
    """Add or overwrite the columns `n_tokens` and `token_tree`, computed from the full `text`.

    A null or empty text has 0 tokens. Special token strings are encoded as ordinary text.
    """

    def index_text(segmenter: Segmenter, text: str | None) -> tuple:
        tree = TokenTree.of(segmenter.segments(text or ""))
        return tree.tokens[1], vars(tree)

    index_udf = _make_segmenter_udf(
        documents, index_text, _INDEXED_SCHEMA, ranks, segment_chars
    )
    return with_struct_fields(documents, index_udf("text"))


def apply_edits(
    indexed_df: DataFrame, edits: Column | str, ranks: Ranks, segment_chars: int = 256
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or `apply_edits` and update its token counts.

    `edits` is an array of (start, end, replacement) with code point offsets, applied sequentially,
    each to the result of the previous edit. Updates `text`, `n_tokens` and `token_tree`, and adds
    the metrics `n_edits` and `reencoded_chars`. Offsets are clamped to the text, an end that is
    null or before the start means an insertion, and a null replacement is treated as empty. Null
    edits, edits with a null start and edits to a null text are skipped.
    """

    def edit_text(
        segmenter: Segmenter,
        text: str | None,
        tree_fields: dict,
        row_edits: list | None,
    ) -> tuple:
        tree = TokenTree(**tree_fields)
        num_edits = 0
        reencoded_chars = 0
        if tree.chars[1] != len(text or ""):
            raise ValueError("a text has changed since its tokens were counted")
        for edit in row_edits if row_edits and text is not None else ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                end = min(max(edit["end"] or 0, start), len(text))
                text = text[:start] + (edit["replacement"] or "") + text[end:]
                reencoded_chars += tree.replace(start, end, text, segmenter)
                num_edits += 1
        return text, tree.tokens[1], num_edits, reencoded_chars, vars(tree)

    edit_udf = _make_segmenter_udf(
        indexed_df, edit_text, _EDITED_SCHEMA, ranks, segment_chars
    )
    return with_struct_fields(indexed_df, edit_udf("text", "token_tree", edits))


def _make_segmenter_udf(
    df: DataFrame,
    row_fn: Callable[..., tuple],
    schema: str,
    ranks: Ranks,
    segment_chars: int,
) -> Callable[..., Column]:
    if segment_chars < 1:
        raise ValueError("a segment must hold at least one character")
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(ranks)
    result_type = arrow_schema(schema)

    def make_batch_fn() -> Callable[..., pa.Array]:
        segmenter = Segmenter(ranks_broadcast.value, segment_chars)

        def process_batch(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns))
            return pa.array(
                [row_fn(segmenter, *row) for row in rows], pa.struct(result_type)
            )

        return process_batch

    return make_text_udf(make_batch_fn, schema)
