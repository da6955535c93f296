"""Read and write web pages as WARC 1.1 files (ISO 28500) with one gzip member per record.

Each archive is one (name, content) row, so a task holds one file in memory at a time. All file I/O
goes through Spark, so it works on any supported file system and tolerates executor failures.
"""

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    endswith,
    lit,
    substring,
    substring_index,
    when,
)

from tweetloom.llm.columnar import byte_lengths, slice_by_size
from tweetloom.sources.files import (
    escape_glob,
    glob_paths,
    move,
    require_writable,
    staging_folder,
)

ARCHIVE_SCHEMA = "name string, content binary"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_PADDING = gzip.compress(b"", mtime=0)
_CHUNK_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A byte range in an archive. `fields` holds headers by lowercase name, or None if corrupt."""

    offset: int
    length: int
    fields: dict[str, str] | None


def pack_archives(
    pages: DataFrame, captured_at: datetime, max_bytes: int = 32 << 20
) -> DataFrame:
    """Pack rows (page_id, url, html) into archives of up to about `max_bytes`, one record per row.

    Pages are packed per partition, without a shuffle. Null HTML becomes an empty record, a null or
    empty URL becomes `about:blank`, and duplicate rows become separate records with distinct ids.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (
            f"pages-{TaskContext.get().partitionId():05}-{n:04}.warc.gz"
            for n in count()
        )
        name, content = next(names), bytearray()
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch["html"])):
                for page in batch[row_slice].to_pylist():
                    record = _serialise_record(f"{name}#{len(content)}", date, **page)
                    content += zlib.compress(record, wbits=_GZIP_WBITS)
                    if len(content) >= max_bytes:
                        yield pa.record_batch({"name": [name], "content": [content]})
                        name, content = next(names), bytearray()
        if content:
            yield pa.record_batch({"name": [name], "content": [content]})

    return pages.select("page_id", "url", col("html").cast("binary")).mapInArrow(
        pack_partition, ARCHIVE_SCHEMA
    )


def _serialise_record(
    location: str, date: str, page_id: int | None, url: str | None, html: bytes | None
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{location} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def write_archives(archives: DataFrame, output_dir: str) -> None:
    """Write each archive to `<output_dir>/<name>`. The directory must be new."""
    spark = archives.sparkSession
    require_writable(spark, False, output_dir)
    # The text writer copies bytes verbatim but appends a separator to each row. A gzip member
    # under 16 MB ends in a zero byte that can double as the separator; larger ones are padded.
    zero_terminated = when(endswith("content", lit(b"\0")), col("content")).otherwise(
        concat("content", lit(_PADDING))
    )
    output_df = archives.select(
        "name",
        substring(zero_terminated, 1, F.length(zero_terminated) - 1).cast("string"),
    )
    with staging_folder(spark, output_dir) as staging_dir:
        output_df.write.partitionBy("name").text(
            staging_dir, compression="none", lineSep="\0"
        )
        for path in glob_paths(spark, f"{escape_glob(staging_dir)}/name=*/part-*"):
            name = unquote(
                posixpath.basename(posixpath.dirname(path)).removeprefix("name=")
            )
            move(spark, path, f"{output_dir}/{posixpath.basename(name)}")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc.gz` files in `input_dir` as (name, content) rows."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    return files_df.select(substring_index("path", "/", -1).alias("name"), "content")


def records(content: bytes) -> Iterator[Record]:
    """Yield the records of an archive. Together, their byte ranges cover the whole archive.

    A record is corrupt if its gzip checksum, length or block digest is invalid. A corrupt record
    extends to the next possible start of a gzip member.
    """
    offset = 0
    while offset < len(content):
        if member := _inflate(content, offset):
            fields = _parse_validated_headers(member[0])
            end = member[1]
            end += len(_PADDING) * content.startswith(_PADDING, end)
        else:
            next_offset = content.find(_GZIP_MAGIC, offset + 1)
            end = next_offset if next_offset >= 0 else len(content)
            fields = None
        yield Record(offset, end - offset, fields)
        offset = end


def _inflate(content: bytes, offset: int) -> tuple[bytes, int] | None:
    """Return (data, end offset) of the gzip member at `offset`, or None if corrupt or truncated."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    output_chunks = []
    try:
        while not decompressor.eof and offset < len(content):
            chunk = content[offset : offset + _CHUNK_BYTES]
            output_chunks.append(decompressor.decompress(chunk))
            offset += len(chunk)
    except zlib.error:
        return None
    return (
        (b"".join(output_chunks), offset - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def _parse_validated_headers(record: bytes) -> dict[str, str] | None:
    header, _, body = record.partition(_BLANK_LINE)
    fields = {
        name.lower(): value
        for name, value in _HEADER_PATTERN.findall(header.decode(errors="replace"))
    }
    block = body[: -len(_BLANK_LINE)]
    has_valid_framing = header.startswith(b"WARC/") and body.endswith(_BLANK_LINE)
    if not has_valid_framing or fields.get("content-length") != str(len(block)):
        return None
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest != digest.hex() and expected_digest.rstrip("=") != _base32(
            digest
        ):
            return None
    return fields


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
