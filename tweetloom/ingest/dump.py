"""Parse a JSON Lines dump into tweets and profile its schema."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from tweetloom.functions.arrays import with_pushdown_barrier
from tweetloom.functions.encoding import from_exact_json, json_skeleton
from tweetloom.ingest.cleaning import GRAPH_RULES, ValidationRules
from tweetloom.schemas import TWEET


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank `line`, adding a `malformed` flag and the tweet columns.

    A line is malformed unless it is a single JSON object whose fields match the schema's types.
    Malformed lines have null tweet columns. Fields not in the schema are dropped.
    """
    parsed = from_exact_json(col("line"), f"struct<{TWEET}>")
    records_df = lines_df.filter(col("line").rlike(r"[^ \t]")).withColumn(
        "record", with_pushdown_barrier(parsed)
    )
    return records_df.select(
        *lines_df.columns, isnull("record").alias("malformed"), "record.*"
    )


def validate_records(
    records_df: DataFrame, rules: ValidationRules = GRAPH_RULES
) -> DataFrame:
    """Add a rejection `reason` to each parsed record, null for valid tweets.

    The raw `line` is kept only for records without a tweet id. It is many times the size of the
    parsed record, and most tweets in a dump may be rejected for having no hashtag.
    """
    reason = when(col("malformed"), "malformed").otherwise(rules.reason())
    validated_df = records_df.withColumn("reason", reason)
    return validated_df.withColumn("line", when(isnull("id"), col("line")))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their file name, `reason`, raw line and tweet columns."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "file_name", "reason", "line", *StructType.fromDDL(TWEET).names
    )


def profile_schema(lines_df: DataFrame) -> DataFrame:
    """Count the lines containing each path and JSON type, skipping lines that are not JSON objects.

    Lines are first grouped by JSON skeleton and counted. Spark's built-in functions cannot traverse
    a document of unknown depth in one pass, so traversal runs in Python, once per distinct skeleton.
    """
    json_types = {
        tuple: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def extract_typed_paths(
        line: str, decoder: json.JSONDecoder
    ) -> set[tuple[str, str]]:
        try:
            document = decoder.decode(line)
        except (ValueError, RecursionError):
            return set()
        nodes = list(document) if isinstance(document, tuple) else []
        for path, value in nodes:
            if isinstance(value, tuple):
                nodes.extend((f"{path}.{key}", child) for key, child in value)
            elif isinstance(value, list):
                nodes.extend((f"{path}[]", child) for child in value)
        return {(path, json_types[type(value)]) for path, value in nodes}

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(
            object_pairs_hook=tuple, parse_int=len, parse_constant=reject_constant
        )
        for batch in batches:
            path_counts = Counter()
            for skeleton, count in zip(*batch.to_pydict().values()):
                path_counts.update(
                    dict.fromkeys(extract_typed_paths(skeleton, decoder), count)
                )
            if path_counts:
                yield pa.record_batch(
                    {
                        "path": [
                            path.encode(errors="replace").decode()
                            for path, _ in path_counts
                        ],
                        "json_type": [json_type for _, json_type in path_counts],
                        "lines": list(path_counts.values()),
                    }
                )

    skeletons_df = lines_df.groupBy(
        json_skeleton(col("line")).alias("skeleton")
    ).count()
    counts_df = skeletons_df.mapInArrow(
        count_paths, "path string, json_type string, lines bigint"
    )
    return counts_df.groupBy("path", "json_type").agg(
        F.sum("lines").alias("line_count")
    )
