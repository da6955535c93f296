"""Tests for file I/O, table storage and the scratch directory."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import write_gzip
from tests.support import assert_same_rows, column_of, collect_rows
from tweetloom.schemas import NUMBERED_LINE
from tweetloom.session import settings
from tweetloom.sources import batches, scratch
from tweetloom.sources.batches import BatchTable, UpsertTable
from tweetloom.sources.csv_files import read_csv, write_csv
from tweetloom.sources.lines import read_lines, unpack_lines, with_line_no
from tweetloom.sources.tables import write_table
from tweetloom.sources.word_lists import parse_list_entries, read_entries


def test_table_is_replaced_only_by_successful_overwrite(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.sql("SELECT string(raise_error('lost')) AS id"), path, overwrite=True
        )
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.range(5), path, overwrite=True).count() == 5
    (backup_dir,) = tmp_path.glob("_table-old-*")
    assert spark.read.parquet(*map(str, backup_dir.glob("*.parquet"))).count() == 3


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # The garbled strings are synthetic test data.
    rng = random.Random(3)
    fragments = [*',"\\\r\n \t#é😀a', '""', "\r\n", "\\N", "null"]
    values = [None, "", *fragments, "x" * 100_000, "\0", "a\0b", "\ufeffa"]
    values += [
        "".join(rng.choices(fragments, k=rng.randrange(2, 6))) for _ in range(600)
    ]
    rows = [(value, rng.choice(values), value) for value in values] + [
        (None, None, None)
    ]
    source_df = spark.createDataFrame(rows, "_c0 string, _c1 string, _c2 string")
    write_csv(source_df, str(tmp_path / "csv"))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path / "csv"), 3)), collect_rows(source_df)
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 9 else "" for i in range(1, 1201)]
    (tmp_path / "a.txt").write_text("\r\n".join(lines[:100]))
    write_gzip(tmp_path / "b.txt.gz", lines[100:400])
    (tmp_path / "c.txt").write_text("")
    (tmp_path / "d [1].txt").write_text("\n".join(lines[400:]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        numbered_rows = collect_rows(with_line_no(read_lines(spark, f"{tmp_path}/*")))
    assert sorted((row["line_no"], row["line"]) for row in numbered_rows) == list(
        enumerate(lines, 1)
    )


@pytest.mark.parametrize(
    ("partitions", "compression"), [(1, "gzip"), (2, "none"), (8, "gzip")]
)
def test_unpack_lines_preserves_content_and_file_names(
    spark, tmp_path, partitions, compression
):
    lines = ["\ufeff" * (1 + i % 2) + "x\r" * (i % 3) for i in range(12)] + ["", "last"]
    file_names = ["b.json"] * 5 + ["a.json", "b.json"] + ["a.json"] * 7
    archive_df = spark.createDataFrame(
        zip(range(-3, 99, 4), file_names, lines), NUMBERED_LINE
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        output_dir = unpack_lines(archive_df, str(tmp_path / "files"), compression)
    actual = read_lines(spark, output_dir, "\n").orderBy("position").collect()
    assert [row.line for row in actual] == lines
    assert all(name in row.file_name for name, row in zip(file_names, actual))


def test_retired_batches_are_unlisted_but_resolvable_by_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_GRACE_VERSIONS", 2)
    table = BatchTable(spark, str(tmp_path))
    for i in [*range(8), 0]:
        table.append(spark.range(i, i + 1), f"load-{i}")
        table.compact(fan_in=2)
    assert not list(tmp_path.glob("*-load-[0-3]"))
    assert sorted(column_of(table.read())) == list(range(8))
    assert sorted(column_of(table.read(table.find("load-2").version))) == [0, 1, 2]


def test_unpack_lines_rejects_embedded_newline(spark, tmp_path):
    archive_df = spark.createDataFrame([(7, "name", "one\ntwo")], NUMBERED_LINE)
    with pytest.raises(Exception, match="line 7 holds a line feed"):
        unpack_lines(archive_df, str(tmp_path / "files"))


def test_word_lists_accept_lf_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "list").write_bytes("PNG\r\n\r\n qbt\nÉ\n".encode())
    entries_df = read_entries(spark, str(tmp_path / "list"))
    assert column_of(parse_list_entries(entries_df, "banned_words")) == [
        "cat",
        " dog",
        "é",
    ]
    assert column_of(parse_list_entries(entries_df, "stop_words")) == [
        "png",
        " qbt",
        "é",
    ]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), "first")
    table.append(spark.range(50), "first")
    table.append(spark.range(10, 90), "second")
    (tmp_path / "table" / "00000002-second" / "_SUCCESS").unlink()
    assert sorted(column_of(table.read())) == [0, 1]
    assert table.append(spark.range(10, 12), "second").version == 3
    assert sorted(column_of(table.read())) == [0, 1, 10, 11]


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        BatchTable(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), ["id"])

    def upsert(batch_name, *id_range):
        return table.append(
            spark.range(*id_range).withColumn("by", lit(batch_name)), batch_name
        )

    first_batch = upsert("a", 0, 3)
    upsert("b", 2, 4)
    table.compact(fan_in=2)
    assert table.versions().count() == 4
    upsert("a", 0, 9)
    upsert("c", 0, 1)
    assert dict(table.read().collect()) == {0: "c", 1: "a", 2: "b", 3: "b"}
    assert dict(table.read(as_of=first_batch.version).collect()) == {
        0: "a",
        1: "a",
        2: "a",
    }


def test_compaction_bounds_batch_count_and_preserves_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    for i in range(14):
        table.append(spark.range(i, i + 1, numPartitions=1), f"batch-{i}")
        table.compact(fan_in=3)
        assert len(table.batches()) <= 4
    assert sorted(column_of(table.read())) == list(range(14))


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "theirs").write_text("keep")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            checkpoint = scratch.IterationCheckpoint("count")
            state_df = spark.range(3)
            for _ in range(4):
                state_df, metrics = checkpoint.save(
                    state_df.selectExpr("id + 1 AS id"), top=F.max("id")
                )
            assert metrics == {"rows": 3, "top": 6}
            assert len(list(tmp_path.glob("*/count-*"))) == 2
            scratch.clear_scratch(spark)
    assert list(tmp_path.iterdir()) == [tmp_path / "theirs"]


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
