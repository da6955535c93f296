"""Line-oriented I/O for plain and compressed text files."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    right,
    spark_partition_id,
    struct,
    when,
)

from tweetloom.operators.ordering import number_rows_by_block, number_rows
from tweetloom.session import shuffle_partitions
from tweetloom.sources.files import (
    escape_glob,
    glob_paths,
    move,
    output_folder,
    staging_folder,
)
from tweetloom.sources.tables import MAX_BYTES_PER_TRIGGER, file_stream

_BYTE_ORDER_MARK = "\ufeff"
_SUFFIXES = {"none": ".txt", "gzip": ".gz"}


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Replace `split_start` with `position`, a sort key of file name and order within the file.

    The rows must still be in read order. Unlike a line number, a position does not require an
    extra pass to count rows.
    """
    row_id = monotonically_increasing_id().alias("serial")
    position = struct("file_name", "split_start", row_id)
    return lines.withColumn("position", position).drop("split_start")


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a file, directory or glob as (file_name, line, position).

    Any line ending is accepted by default.
    """
    paths = [escape_glob(match) for match in glob_paths(spark, path)]
    if not paths:
        raise FileNotFoundError(f"nothing matches {path}")
    return with_position(_with_file_metadata(spark.read.text(paths, lineSep=line_end)))


def watch_lines(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    max_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Return a `file_stream` of (file_name, split_start, line) for files landing in a directory."""
    return _with_file_metadata(
        file_stream(spark, max_bytes).text(path, lineSep=line_end)
    )


def with_line_no(lines: DataFrame) -> DataFrame:
    """Replace `position` with a 1-based `line_no` across all files. Requires an extra pass."""
    split = struct("position.file_name", "position.split_start")
    return number_rows_by_block(lines, split, col("position.serial"), "line_no").drop(
        "position"
    )


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a single-column DataFrame as UTF-8 text files."""
    with output_folder(lines.sparkSession, path, overwrite) as output_dir:
        lines.write.text(output_dir)


def unpack_lines(archive: DataFrame, path: str, compression: str = "none") -> str:
    """Write a (line_no, file_name, line) table to a directory of text files, preserving order.

    Each file is named with a sequence number and its sanitized `file_name`. Read the files with the
    line separator "\\n" to round-trip every line exactly. Empty input produces one empty file.
    """
    spark, line = archive.sparkSession, col("line")
    num_partitions = shuffle_partitions(spark)
    partitioned = archive.repartitionByRange(num_partitions, "line_no")
    with_partition_id = partitioned.withColumn("share", spark_partition_id())
    window = Window.partitionBy("share").orderBy("line_no")
    is_file_start = ~lag("file_name").over(window).eqNullSafe(col("file_name"))
    first_line_no = F.max(when(col("opens_file"), col("line_no"))).over(window)
    safe_name = concat(
        lit("-"), right(regexp_replace("file_name", r"[^\w.-]", "_"), lit(99))
    )
    error_message = format_string("line %d holds a line feed", "line_no")
    # Readers strip one BOM from the start of a file, so add another if the first line has its own.
    needs_extra_bom = col("opens_file") & line.startswith(_BYTE_ORDER_MARK)
    output_line = (
        when(line.contains("\n"), raise_error(error_message))
        .when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
    )
    output_df = (
        with_partition_id.repartitionById(num_partitions, "share")
        .withColumn("opens_file", is_file_start)
        .select(
            concat(first_line_no, safe_name).alias("file"),
            "line_no",
            output_line.alias("line"),
        )
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
    )
    with staging_folder(spark, path) as staging_dir:
        output_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
            staging_dir, compression
        )
        part_files = glob_paths(spark, f"{escape_glob(staging_dir)}/file=*/part-*")
        matches = (
            re.search(r"/file=(-?\d+)(-[^/]*)/[^/]+$", part) for part in part_files
        )
        for index, match in enumerate(sorted(matches, key=lambda m: int(m[1]))):
            suffix = _SUFFIXES[compression]
            move(
                spark,
                match.string,
                f"{path}/{index:09}{match[2].removesuffix(suffix)}{suffix}",
            )
    if not part_files:
        archive.select("line").write.mode("append").text(path, compression)
    return path


def restore_line_numbers(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Map the 1-based line numbers of unpacked lines back to their originals in `archive`."""
    min_line_no, max_line_no, count = archive.agg(
        F.min("line_no"), F.max("line_no"), F.count("*")
    ).first()
    if count == 0:
        return lines
    if max_line_no - min_line_no + 1 == count:
        return lines.withColumn("line_no", col("line_no") - 1 + min_line_no)
    mapping = number_rows(archive.select("line_no"), ["line_no"], "counted")
    return (
        lines.withColumnRenamed("line_no", "counted")
        .join(mapping, "counted")
        .drop("counted")
    )
