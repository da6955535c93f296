"""Audit replicas of a WARC collection with Merkle trees.

The leaves of a replica's tree are its records. Above them are increasingly wide byte ranges within
a file, then the file, then buckets of files by name hash (the `SHELF` level), then the root. A
node's position depends only on file names and offsets, so local corruption leaves all other
branches unchanged. The audit starts at the roots and descends only into nodes that differ.
"""

import hashlib
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tweetloom.llm.columnar import arrow_schema
from tweetloom.llm.warc import read_archives, records
from tweetloom.sources.scratch import stash_with_metrics

_NUM_BUCKETS = 1024

# Byte range sizes for the levels below a file, largest first.
_RANGE_BYTES = (1 << 22, 1 << 16)

ROOT, SHELF, FILE = 0, 1, 2
RECORD_LEVEL = FILE + len(_RANGE_BYTES) + 1

_NODE_SCHEMA = (
    "replica string, parent string, node string, digest binary, file string, offset bigint,"
    " length bigint, intact boolean, record_id string, target_uri string, level int"
)

_WARC_HEADERS = {"record_id": "warc-record-id", "target_uri": "warc-target-uri"}

# Domain separation prefixes prevent a leaf from being passed off as an inner node, or vice versa.
_LEAF, _INNER = b"\x00", b"\x01"


def write_merkle_trees(
    spark: SparkSession, replica_paths: Mapping[str, str], path: str
) -> DataFrame:
    """Build each replica's Merkle tree and write all nodes to `path`, partitioned by level."""
    schema = arrow_schema(_NODE_SCHEMA)

    def hash_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in zip(*batch.columns):
                replica, file_name, content = (value.as_py() for value in archive)
                nodes = [
                    node | {"replica": replica}
                    for node in _build_file_nodes(file_name, content)
                ]
                yield pa.RecordBatch.from_pylist(nodes, schema)

    def write_nodes(nodes: DataFrame, mode: str) -> DataFrame:
        nodes.write.partitionBy("level").parquet(path, mode)
        return spark.read.schema(_NODE_SCHEMA).parquet(path)

    archives = (
        read_archives(spark, replica_path).select(lit(replica), "name", "content")
        for replica, replica_path in replica_paths.items()
    )
    nodes = write_nodes(
        reduce(DataFrame.union, archives).mapInArrow(hash_archives, _NODE_SCHEMA),
        "error",
    )
    bucket_nodes = _build_parent_nodes(nodes.filter(col("level") == FILE), SHELF)
    return write_nodes(
        bucket_nodes.union(_build_parent_nodes(bucket_nodes, ROOT)), "append"
    )


def _build_file_nodes(file_name: str, content: bytes) -> Iterator[dict]:
    def get_node_id(level: int, offset: int) -> str:
        if level == SHELF:
            return str(zlib.crc32(file_name.encode()) % _NUM_BUCKETS)
        return (
            file_name
            if level == FILE
            else f"{file_name}/{offset // (*_RANGE_BYTES, 1)[level - FILE - 1]}"
        )

    def build_node(level: int, offset: int, length: int, hash_input: bytes) -> dict:
        node_id = get_node_id(level, offset)
        digest = hashlib.sha256(hash_input + node_id.encode()).digest()
        tree_fields = {
            "level": level,
            "parent": get_node_id(level - 1, offset),
            "node": node_id,
            "digest": digest,
        }
        return tree_fields | {"file": file_name, "offset": offset, "length": length}

    nodes = []
    for record in records(content):
        record_bytes, fields = (
            content[record.offset : record.offset + record.length],
            record.fields or {},
        )
        identifiers = {
            column: fields.get(header) for column, header in _WARC_HEADERS.items()
        }
        leaf = build_node(
            RECORD_LEVEL, record.offset, record.length, _LEAF + record_bytes
        )
        nodes.append(leaf | identifiers | {"intact": bool(fields)})
    yield from nodes

    for level in reversed(range(FILE, RECORD_LEVEL)):
        sibling_groups = [
            list(group) for _, group in groupby(nodes, lambda child: child["parent"])
        ]
        nodes = []
        for children in sibling_groups:
            hash_input = _INNER + b"".join(child["digest"] for child in children)
            length = sum(child["length"] for child in children)
            nodes.append(build_node(level, children[0]["offset"], length, hash_input))
        yield from nodes


def _build_parent_nodes(children: DataFrame, level: int) -> DataFrame:
    sorted_children = sort_array(
        collect_list(struct("node", F.hex("digest").alias("hex")))
    )
    hash_input = concat(lit(_INNER), unhex(array_join(sorted_children["hex"], "")))
    return (
        children.groupBy("replica", "parent")
        .agg(unhex(sha2(hash_input, 256)).alias("digest"))
        .withColumns({"node": col("parent"), "parent": lit(""), "level": lit(level)})
    )


def audit_merkle_trees(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return the faulty records in the given replicas, or no rows if their root hashes match.

    The columns are (replica, file, offset, length, fault, record_id, target_uri, repair_from). A
    record is `corrupt` if it fails its integrity checks, `missing` if only other replicas have an
    intact record at its offset, and `diverged` if it is intact but another version is at least as
    common. `repair_from` names a replica holding the single most common intact version, if there is
    one; the length, ID and URI then come from that version. Corruption that is identical across all
    replicas is not reported.
    """
    replica_trees = trees.filter(col("replica").isin(*replicas))
    nodes = replica_trees.filter(col("level") == ROOT)
    for level in range(ROOT, RECORD_LEVEL):
        grouped_nodes = nodes.groupBy(col("node").alias("parent"))
        comparison = grouped_nodes.agg(_replicas_differ(replicas).alias("differs"))
        mismatches, metrics = stash_with_metrics(
            comparison.filter("differs"), "branches"
        )
        if not metrics["rows"]:
            return _classify_faults(replica_trees.limit(0), replicas)
        nodes = replica_trees.filter(col("level") == level + 1).join(
            mismatches, "parent", "semi"
        )
    return _classify_faults(nodes, replicas)


def _replicas_differ(replicas: Sequence[str]) -> Column:
    return (F.min("digest") != F.max("digest")) | (count("*") < len(replicas))


def _classify_faults(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    votes = count_if("intact").over(Window.partitionBy("file", "offset", "digest"))
    copy_struct = struct(
        "replica", "digest", "votes", "length", "record_id", "target_uri"
    )
    copies_by_location = (
        leaves.withColumn("votes", votes)
        .groupBy("file", "offset")
        .agg(
            sort_array(collect_list(copy_struct)).alias("copies"),
            nullif(F.max("votes"), lit(0)).alias("most_votes"),
            _replicas_differ(replicas).alias("differs"),
        )
    )
    top_voted_copies = F.filter(
        "copies", lambda copy: copy["votes"] == col("most_votes")
    )
    repair_source = when(
        size(top_voted_copies) == col("most_votes"), get(top_voted_copies, 0)
    )
    replica_copy = get(
        F.filter("copies", lambda copy: copy["replica"] == col("replica")), 0
    )
    fault = (
        when(replica_copy.isNull(), when(isnotnull("most_votes"), "missing"))
        .when(replica_copy["votes"] == 0, "corrupt")
        .when(~replica_copy["digest"].eqNullSafe(repair_source["digest"]), "diverged")
    )
    record_metadata = coalesce(repair_source, replica_copy, get(top_voted_copies, 0))
    return (
        copies_by_location.filter("differs")
        .withColumn("replica", explode(lit(list(replicas))))
        .select(
            "replica",
            "file",
            "offset",
            record_metadata["length"].alias("length"),
            fault.alias("fault"),
            *(
                record_metadata[name].alias(name)
                for name in ("record_id", "target_uri")
            ),
            repair_source["replica"].alias("repair_from"),
        )
        .dropna(subset="fault")
    )
