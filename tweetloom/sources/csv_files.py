"""Headerless CSV that round-trips every string exactly.

An empty field is null and `""` is the empty string. Quotes are doubled, and values may span lines.
"""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.sources.files import output_folder, unique_name

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a DataFrame to a directory of CSV files."""
    with output_folder(df.sparkSession, path, overwrite) as output_dir:
        df.write.options(**_DIALECT).csv(output_dir)


def read_csv(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read CSV files as the string columns `_c0`, `_c1` and so on."""
    schema = ", ".join(f"_c{i} string" for i in range(num_columns))
    # Spark reads any value equal to `nullValue` (by default `""`) as null, so use a unique sentinel.
    null_sentinel = unique_name("null")
    return spark.read.options(**_DIALECT).csv(
        path, schema, multiLine=True, nullValue=null_sentinel
    )
