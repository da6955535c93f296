"""Write cells to an external wide-column store through a caller-supplied client."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from itertools import batched, groupby
from operator import itemgetter
from types import SimpleNamespace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    inline,
    lit,
    octet_length,
    transform,
)

from tweetloom.keyed.cells import CELL_KEY
from tweetloom.sources.scratch import stash

_RECEIPT_SCHEMA = pa.schema({"row_key": pa.string(), "receipt": pa.string()})
_RECEIPTS_PER_BATCH = 100


class StoreConnection(Protocol):
    """Interface for a client connection to a single table."""

    def put(self, row: bytes, data: Mapping[bytes, bytes]) -> str | None:
        """Upsert cells of one row, keyed by `family:qualifier`, leaving its other cells unchanged.

        Raises if the store rejects the write. May return a receipt.
        """


# Opens a connection to the named table.
ConnectionFactory = Callable[[str], AbstractContextManager[StoreConnection]]


def send_cells(
    cells_df: DataFrame,
    connect: ConnectionFactory,
    table_name: str,
    max_cells: int | None = None,
) -> DataFrame:
    """Write keyed table cells to a store and return the (row_key, receipt) of each put.

    Each row is sent as a single put unless `max_cells` limits the put size, in which case very wide
    rows can be split across tasks. Each task opens one connection and writes one key range, so it
    contacts few of the store's servers. Task retries are idempotent.
    """

    def put_rows(put: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_cells = (
            cell for batch in batches for cell in zip(*batch.to_pydict().values())
        )
        for row_key, row_cells in groupby(partition_cells, itemgetter(0)):
            for chunk in batched(row_cells, max_cells) if max_cells else [row_cells]:
                data = {
                    ":".join(column_parts).encode(): value.encode()
                    for _, *column_parts, value in chunk
                }
                yield {"row_key": row_key, "receipt": put(row_key.encode(), data)}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect(table_name) as connection:
            for receipts in batched(
                put_rows(connection.put, batches), _RECEIPTS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(receipts), _RECEIPT_SCHEMA)

    partitioned_df = cells_df.select(*CELL_KEY, "cell_value").repartitionByRange(
        *CELL_KEY if max_cells else CELL_KEY[:1]
    )
    receipts_df = partitioned_df.sortWithinPartitions(*CELL_KEY).mapInArrow(
        write_partition, "row_key string, receipt string"
    )
    return stash(receipts_df, "receipts")


def dry_run() -> ConnectionFactory:
    """Create a client that writes nothing and returns a JSON record of each put as its receipt."""

    def connect(table_name: str) -> AbstractContextManager:
        def put(row: bytes, data: Mapping[bytes, bytes]) -> str:
            cells = [
                [*column.decode().split(":", 1), data[column].decode()]
                for column in sorted(data)
            ]
            return json.dumps(
                {"row_key": row.decode(), "table_name": table_name, "cells": cells}
            )

        return nullcontext(SimpleNamespace(put=put))

    return connect


def parse_recorded_puts(receipts_df: DataFrame) -> DataFrame:
    """Parse `dry_run` receipts into one row per put. Assumes a single column family per put."""
    record = from_json(
        "receipt", "row_key string, table_name string, cells array<array<string>>"
    )
    values = transform("cells", lambda cell: cell[2])
    value_bytes = aggregate(
        values, lit(0).cast("bigint"), lambda acc, value: acc + octet_length(value)
    )
    return receipts_df.select(inline(array(record))).select(
        "row_key",
        "table_name",
        col("cells")[0][0].alias("family"),
        transform("cells", lambda cell: cell[1]).alias("qualifiers"),
        values.alias("cell_values"),
        value_bytes.alias("value_bytes"),
    )
