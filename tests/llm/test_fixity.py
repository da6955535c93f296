"""Tests for WARC files and fixity audits, using synthetic pages and injected corruption."""

import gzip
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_df, random_words, with_conflicting_columns
from tweetloom.llm import fixity, warc
from tweetloom.llm.tables import SCHEMAS

CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)


def _write(spark, pages: list[tuple], output_dir: Path) -> list[Path]:
    df = with_conflicting_columns(make_df(spark, pages, SCHEMAS["pages"]))
    warc.write_archives(
        warc.pack_archives(df, CAPTURED_AT, max_bytes=100_000), str(output_dir)
    )
    return sorted(output_dir.glob("*.warc.gz"))


def _copy(source: Path, target: Path) -> None:
    shutil.copytree(source, target, ignore=shutil.ignore_patterns(".*"))


def _audit(spark, root: Path, replicas: str):
    trees = fixity.write_merkle_trees(
        spark, {name: str(root / name) for name in replicas}, f"{root}/trees"
    )
    return trees, fixity.audit_merkle_trees(trees, list(replicas)).collect()


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> list[Path]:
    pages = [
        (i, f"http://example.org/{i}", " ".join(random_words(i, 800)))
        for i in range(300)
    ]
    return _write(spark, pages, tmp_path_factory.mktemp("warc") / "original")


def test_edge_case_pages_round_trip_through_standard_gzip(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = "x" * 17_000_000
    pages = [(1, "http://a/ b\r\nc", adversarial_html)] * 2
    pages += [(None, None, None), (3, "", ""), (4, "u", long_html)]
    actual, record_ids = [], set()
    for path in _write(spark, pages, tmp_path / "odd"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            length = int(fields["Content-Length"])
            actual.append((fields["WARC-Target-URI"], remaining[:length].decode()))
            record_ids.add(fields["WARC-Record-ID"])
            remaining = remaining[length + 4 :]
        assert all(record.fields for record in warc.records(path.read_bytes()))
    duplicates = [("about:blank", ""), ("http://a/%20b%0D%0Ac", adversarial_html)]
    assert sorted(actual) == sorted([*duplicates, *duplicates, ("u", long_html)])
    assert len(record_ids) == 5


def test_identical_replicas_have_equal_merkle_roots_and_no_faults(
    spark, original, tmp_path
):
    for name in "ab":
        _copy(original[0].parent, tmp_path / name)
    trees, faults = _audit(spark, tmp_path, "ab")
    roots = trees.filter(col("level") == fixity.ROOT).collect()
    assert len(roots) == 2 and roots[0].digest == roots[1].digest
    assert (
        trees.filter(col("level") == fixity.RECORD_LEVEL).filter("intact").count()
        == 600
    )
    assert faults == []


def test_audit_locates_every_fault_type(spark, strained, original, tmp_path):
    for name in "abc":
        _copy(original[0].parent, tmp_path / name)
    bit_flipped, truncated, deleted, forged = original[:4]
    records = {path: list(warc.records(path.read_bytes())) for path in original[:4]}

    content = bytearray(bit_flipped.read_bytes())
    content[records[bit_flipped][3].offset + 100] ^= 1
    (tmp_path / "a" / bit_flipped.name).write_bytes(content)
    (tmp_path / "b" / truncated.name).write_bytes(
        truncated.read_bytes()[: records[truncated][-2].offset + 50]
    )
    (tmp_path / "c" / deleted.name).unlink()
    content = forged.read_bytes()
    first = records[forged][0]
    last = records[forged][-1]
    (tmp_path / "b" / forged.name).write_bytes(
        content[: last.offset] + content[: first.length]
    )

    expected = [
        ("a", bit_flipped, records[bit_flipped][3], "corrupt", "b"),
        ("b", truncated, records[truncated][-2], "corrupt", "a"),
        ("b", truncated, records[truncated][-1], "missing", "a"),
        ("b", forged, last, "diverged", "a"),
        *(("c", deleted, record, "missing", "a") for record in records[deleted]),
    ]
    trees, faults = _audit(spark, tmp_path, "abc")
    assert sorted((*row[:5], row.target_uri, row.repair_from) for row in faults) == [
        (
            replica,
            path.name,
            record.offset,
            record.length,
            fault,
            record.fields["warc-target-uri"],
            source,
        )
        for replica, path, record, fault, source in expected
    ]

    # With only two replicas, there is no majority to decide between two intact records.
    unresolved = (
        fixity.audit_merkle_trees(trees, ["a", "b"])
        .filter("fault = 'diverged'")
        .collect()
    )
    assert sorted((row.replica, row.repair_from) for row in unresolved) == [
        ("a", None),
        ("b", None),
    ]

    # The audit skips subtrees whose root digests match, so it cannot detect changes inside them.
    in_skipped_subtree = (col("level") > fixity.FILE) & (
        col("file") == original[-1].name
    )
    tampered = trees.filter(~(in_skipped_subtree & (col("replica") == "a")))
    assert sorted(fixity.audit_merkle_trees(tampered, list("abc")).collect()) == sorted(
        faults
    )


def test_block_digest_mismatch_marks_record_corrupt(original):
    content = original[0].read_bytes()
    record = gzip.decompress(content[: next(warc.records(content)).length])
    assert next(warc.records(gzip.compress(record))).fields
    assert not next(warc.records(gzip.compress(record[:-5] + b"?\r\n\r\n"))).fields


def test_empty_replicas_have_no_faults(spark, tmp_path):
    assert _write(spark, [], tmp_path / "a") == _write(spark, [], tmp_path / "b") == []
    assert _audit(spark, tmp_path, "ab")[1] == []
