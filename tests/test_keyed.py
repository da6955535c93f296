"""Tests for keyed-table bulk loads and stored document parsing."""

import json
import pickle
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, connect, collect_rows, reference_rows
from tweetloom.keyed import cells, jobs, queries
from tweetloom.keyed.external import send_cells
from tweetloom.sources.batches import BatchTable
from tweetloom.sources.tables import read_input_table


def _parse_entries(document: str) -> list[dict] | None:
    try:
        entries = json.loads(document)
        scores = [
            entry.get(name) for entry in entries for name in ("hscore", "intscore")
        ]
    except (AttributeError, TypeError, ValueError):
        return None
    has_valid_scores = all(type(score) in (int, float, type(None)) for score in scores)
    return entries if has_valid_scores and isinstance(entries, list) else None


def test_unpacked_documents_match_reference_parser(spark, data_dir, tmp_path):
    latest_cells = connect(data_dir).sql(
        "SELECT row_key, arg_max(cell_value, written_at) FROM stored_cells "
        "WHERE family = 'cf' AND qualifier = 'data' GROUP BY row_key"
    )
    documents = {key: _parse_entries(value) for key, value in latest_cells.fetchall()}
    expected = {
        (key, position, *map(entry.get, ("cid", "hscore", "intscore", "abs_latest")))
        for key, entries in documents.items()
        for position, entry in enumerate(entries or (), start=1)
    }
    edges = queries.stored_documents_to_edges(spark, data_dir).collect()
    assert (
        expected and len(edges) == len(expected) and set(map(tuple, edges)) == expected
    )

    jobs.unpack_documents(
        read_input_table(spark, data_dir, "stored_cells"), str(tmp_path / "bad")
    )
    rejected_keys = {
        row.row_key for row in spark.read.parquet(str(tmp_path / "bad")).collect()
    }
    assert rejected_keys == {
        key for key, entries in documents.items() if entries is None
    }


def test_split_points_partition_keys_evenly(spark, data_dir):
    keys = sorted(row["row_key"] for row in reference_rows(data_dir, "keyed_bulk_load"))
    splits = sorted(queries.keyed_split_points(spark, data_dir).collect())
    assert [split_no for split_no, _ in splits] == list(range(1, 16))
    assert all(
        abs(keys.index(key) + 1 - split_no * len(keys) / 16) <= 1
        for split_no, key in splits
    )


def test_bulk_load_is_last_write_wins_and_idempotent(spark, tmp_path):
    # All lines, including the malformed one, are synthetic test data.
    (tmp_path / "1.csv").write_text(
        '"k|old"|note"\r\n"j|first"\r\n"j|second"\r\nbroken\r\n'
    )
    (tmp_path / "2.csv").write_text('"k|new"|\n')
    table = jobs.keyed_table(spark, str(tmp_path / "table"))
    layout = cells.LineLayout("|", ("id", "body", "remark"), "f")

    for action in ("inserted", "unchanged"):
        result = jobs.bulk_load(
            str(tmp_path / "*.csv"), table, str(tmp_path / "bad"), layout
        )
        assert result.rejected_lines == 1
        assert sorted(table.outcome(result.version).collect()) == [
            ("j", "f", "body", "second", action),
            ("k", "f", "body", "new", action),
            ("k", "f", "remark", "note", action),
        ]
    rejects = BatchTable(spark, str(tmp_path / "bad")).read().select("line", "reason")
    assert_same_rows(
        collect_rows(rejects), [{"line": "broken", "reason": "too_few_fields"}] * 2
    )


def test_external_store_receives_all_cells_in_bounded_puts(spark, strained, tmp_path):
    @contextmanager
    def open_store(table_name):
        puts = []
        yield SimpleNamespace(put=lambda row, data: puts.append((row, data)))
        (tmp_path / uuid.uuid4().hex).write_bytes(pickle.dumps(puts))

    cell_rows = [("wide", "cf", str(i), "é") for i in range(200)] + [
        ("narrow", "f", "q", "")
    ]
    send_cells(
        spark.createDataFrame(cell_rows, [*cells.CELL_KEY, "cell_value"]),
        open_store,
        "ft",
        7,
    )
    puts_by_task = [pickle.loads(file.read_bytes()) for file in tmp_path.iterdir()]
    puts = [put for task_puts in puts_by_task for put in task_puts]
    assert len(puts_by_task) > 1 and max(len(data) for _, data in puts) == 7
    assert sorted(
        (row, *cell) for row, data in puts for cell in data.items()
    ) == sorted(
        (row.encode(), f"{family}:{qualifier}".encode(), value.encode())
        for row, family, qualifier, value in cell_rows
    )


@pytest.mark.parametrize(
    "options", [{"separator": ""}, {"header": ("uid",)}, {"header": ("uid", "a", "a")}]
)
def test_invalid_layouts_are_rejected(options):
    with pytest.raises(ValueError):
        cells.LineLayout(**options)
