"""Format conversations as training text with a loss mask, and parse that text back into turns.

Batch rendering is vectorized, with no per-turn Python loop: offsets are computed from the segment
lengths, and each segment type is scattered into a single preallocated Arrow buffer.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
)

from tweetloom.llm.columnar import (
    arrow_schema,
    to_list_array,
    to_struct_array,
    byte_lengths,
    list_offsets,
    lengths_to_offsets,
    segment_ids,
    ranges,
    slice_by_size,
    segment_sums,
    text_bytes,
)
from tweetloom.operators.ordering import paginate
from tweetloom.operators.skew import hot_keys, size_by_bytes
from tweetloom.sources.scratch import stash

_ESCAPE = "\\"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

_FORMATTED_SCHEMA = (
    "conv_id bigint, part int, is_full boolean, n_turns bigint, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_RESULT_SCHEMA = f"digest struct<{_DIGEST_SCHEMA}>, unread struct<{_FORMATTED_SCHEMA}>"
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `divider`, text, `closing` and a line feed.

    Within roles and texts, backslashes are doubled and markers are escaped with a backslash after
    their first character, so neither a parser nor a tokenizer can mistake them for delimiters.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in (self.opening, self.divider, self.closing):
            has_self_overlap = any(
                marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if (
                not marker
                or not marker.isascii()
                or _ESCAPE in marker
                or has_self_overlap
            ):
                raise ValueError(
                    f"{marker!r} must be ASCII with no backslash and no self-overlap"
                )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original, unescaped (role, text) of each turn."""
        opening, divider, closing = map(
            re.escape, (self.opening, self.divider, self.closing)
        )
        role_pattern, text_pattern = (
            rf"((?:\\.|(?!{end}).)*+){end}" for end in (divider, closing)
        )
        pattern = re.compile(f"{opening}{role_pattern}{text_pattern}\n", re.DOTALL)
        position = 0
        while position < len(formatted):
            if not (turn := pattern.match(formatted, position)):
                raise ValueError(f"no whole turn starts at character {position}")
            yield unescape(turn[1]), unescape(turn[2])
            position = turn.end()


def unescape(escaped: str) -> str:
    """Remove template escaping from a role or text."""
    return _ESCAPE_PATTERN.sub(r"\1", escaped)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1000,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as training text with a loss mask.

    Returns (conv_id, part, is_full, n_turns, text, loss_spans). `loss_spans` holds the code point
    offsets in `text` of the content of each turn whose role is in `loss_roles`. Conversations are
    split into parts of at most `max_turns` turns, so no task has to hold an entire long
    conversation. `is_full` marks the parts that reach this limit.

    Rows are ordered by `turn` (nulls last), then by role and text; duplicate rows produce duplicate
    turns. A null role or text is treated as empty. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select(col("conv_id").cast("bigint"), "turn", role, text)
    hot_conv_ids = hot_keys(
        normalized, "conv_id", size=size_by_bytes(octet_length("text"))
    )
    parts = paginate(
        normalized,
        ["conv_id"],
        [asc_nulls_last("turn"), "role", "text"],
        max_turns,
        hot_conv_ids,
    )
    loss_role_array = pa.array(loss_roles, pa.string())

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["page"].flatten().field("text")
            offsets = list_offsets(batch["page"])
            is_full = np.diff(offsets) == max_turns
            metadata = {
                "conv_id": batch["conv_id"],
                "part": batch["page_no"],
                "is_full": is_full,
            }
            for row_slice in slice_by_size(segment_sums(byte_lengths(texts), offsets)):
                slice_metadata = {
                    name: column[row_slice] for name, column in metadata.items()
                }
                yield pa.record_batch(
                    slice_metadata
                    | _render_parts(batch["page"][row_slice], template, loss_role_array)
                )

    return parts.mapInArrow(render_batches, _FORMATTED_SCHEMA)


def _render_parts(
    parts: pa.Array, template: ChatTemplate, loss_roles: pa.Array
) -> dict[str, pa.Array]:
    turns = parts.flatten()
    turn_offsets = list_offsets(parts)
    markers = [template.opening, template.closing]
    segments = [
        _repeat_marker(template.opening, len(turns)),
        _escape_texts(turns.field("role"), [*markers, template.divider]),
        _repeat_marker(template.divider, len(turns)),
        _escape_texts(turns.field("text"), markers),
        _repeat_marker(template.closing + "\n", len(turns)),
    ]
    segments_per_turn = len(segments)
    text_segment_index = 3
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, (data, _) in enumerate(segments):
        output[ranges(byte_offsets[i:-1:segments_per_turn], lengths[:, i])] = data
    buffers = [
        None,
        pa.py_buffer(byte_offsets[turn_offsets * segments_per_turn]),
        buffer,
    ]
    texts = pa.Array.from_buffers(pa.large_string(), len(parts), buffers)

    # Every UTF-8 byte starts a code point, except continuation bytes (10xxxxxx).
    char_offsets = lengths_to_offsets(
        segment_sums((output & 0xC0) != 0x80, byte_offsets)
    )
    loss_turns = np.flatnonzero(pc.is_in(turns.field("role"), loss_roles))
    part_starts = char_offsets[
        turn_offsets[segment_ids(turn_offsets)[loss_turns]] * segments_per_turn
    ]
    loss_segments = loss_turns * segments_per_turn + text_segment_index
    spans = to_struct_array(
        start=char_offsets[loss_segments] - part_starts,
        end=char_offsets[loss_segments + 1] - part_starts,
    )
    return {
        "n_turns": pa.array(np.diff(turn_offsets)),
        "text": texts.cast(pa.string()),
        "loss_spans": to_list_array(spans, np.searchsorted(loss_turns, turn_offsets)),
    }


def _repeat_marker(marker: str, count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.tile(np.frombuffer(marker.encode(), np.uint8), count), np.arange(
        count + 1
    ) * len(marker)


def _escape_texts(
    texts: pa.Array, markers: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    needs_escape = data == ord(_ESCAPE)
    for marker in markers:
        matches = np.flatnonzero(data == ord(marker[0]))
        matches = matches[
            matches + len(marker) <= offsets[np.searchsorted(offsets, matches, "right")]
        ]
        for i, character in enumerate(marker):
            matches = matches[data[matches + i] == ord(character)]
        needs_escape[matches + (len(marker) > 1)] = True
    escape_positions = np.flatnonzero(needs_escape)
    return np.insert(data, escape_positions, ord(_ESCAPE)), offsets + np.searchsorted(
        escape_positions, offsets
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations into one digest row each, for validation against the source.

    `turns_sha256` hashes the role and text of every turn, each followed by a line feed.
    `loss_chars` and `loss_sha256` are the length and hash of the unescaped text in the loss spans.

    Conversations that do not fill their first part are processed without a shuffle. Hashing is
    order-dependent, so the parts of any other conversation stream sequentially through one task.
    """

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*group, template)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    def digest_short_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_long = (pc.field("part") > 1) | pc.field("is_full")
        for batch in batches:
            table = pa.table(batch)
            part_type = pa.struct(batch.schema)
            for long_parts in table.filter(is_long).to_batches():
                yield build_result_batch(
                    pa.nulls(len(long_parts), pa.struct(schema)),
                    long_parts.to_struct_array(),
                )
            for short_digests in digest_batches(table.filter(~is_long).to_batches()):
                yield build_result_batch(
                    short_digests.to_struct_array(),
                    pa.nulls(len(short_digests), part_type),
                )

    def build_result_batch(
        digests: pa.Array, deferred_parts: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch({"digest": digests, "unread": deferred_parts})

    schema = arrow_schema(_DIGEST_SCHEMA)
    parts = formatted.select(arrow_schema(_FORMATTED_SCHEMA).names)
    results = stash(
        parts.mapInArrow(digest_short_conversations, _RESULT_SCHEMA), "digests"
    )
    digests, deferred_parts = (
        results.filter(isnotnull(column)).select(f"{column}.*")
        for column in ("digest", "unread")
    )
    sorted_parts = deferred_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return digests.union(sorted_parts.mapInArrow(digest_batches, _DIGEST_SCHEMA))


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | hashes
