"""Helpers for building small corpora and querying the sample corpus with DuckDB."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sql_rows
from tweetloom.llm.columnar import arrow_schema
from tweetloom.llm.tables import SCHEMAS
from tweetloom.sql import build_statement

TEXT_SCHEMA = "doc_id bigint, text string"
TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score size row node group name key line lines site salt rank count draw range plan spans"
    " item_ids n_hit n_lines n_removed n_tokens target repeats selected grade features col pos"
    " document others signature fingerprint page place code token_tree"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = TEXT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate `count` synthetic words from the given seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=count)
    ]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def reference_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference SQL file in DuckDB and return its rows."""
    return sql_rows(connect(data_dir), build_statement(query_name))
