"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Each node is indexed by its (coordinate, value) pairs. With posting lists sorted shortest first,
   two nodes with enough collisions must share a list in their prefixes. Only those lists are
   merged. Longer lists are skipped, and their collisions are counted from the signatures, stopping
   once a pair cannot reach the threshold (based on Li, Lu and Lu, "Efficient merging and filtering
   algorithms for approximate string searches").
3. Pairs above the match threshold form candidate clusters, which are verified on the full sets.

Steps 2 and 3 neither materialise all pairs nor drop any; see `linking`.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tweetloom.llm import minhash
from tweetloom.llm.columnar import (
    to_list_array,
    to_struct_array,
    make_text_udf,
    with_struct_fields,
)
from tweetloom.llm.components import label_components
from tweetloom.llm.linking import link_similar_within_groups
from tweetloom.operators.ordering import first_per_key
from tweetloom.operators.skew import hot_keys, salted_join
from tweetloom.session import settings
from tweetloom.sources.files import unique_name
from tweetloom.sources.scratch import stash, stash_with_metrics

_SLICE_BYTES = 1 << 20

# Every step materialises its output, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# When sizing blocks of full shingle sets, this many shingles count as one document.
_SHINGLES_PER_DOCUMENT = 500


def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
    block_documents: int = 1000,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text).

    Texts are split on ASCII whitespace, with A to Z lower-cased. Two texts are linked if their sets
    of `width`-word shingles have a Jaccard index of at least `similarity`. A pair exactly at the
    threshold is missed with probability `miss_rate`, and more similar pairs far less often.
    `component_id` is the minimum id in the connected component; `kept` marks rows with that id.

    A text shorter than `width` words is one shingle; null or blank texts have none and are never
    linked. Rows with duplicate ids are each compared on their own text. Rows with a null id are
    linked as usual, but are kept only if every id in their group is null. Each task holds about
    twice `block_documents` documents.
    """
    groups = _assign_duplicate_groups(
        documents, similarity, width, miss_rate, block_documents
    )
    doc_id = col("row.doc_id")
    min_id = col("keeper.doc_id")
    return groups.select(
        doc_id,
        "n_shingles",
        min_id.alias("component_id"),
        doc_id.eqNullSafe(min_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
    block_documents: int = 1000,
) -> DataFrame:
    """Keep exactly one full row, with the minimum id, from each of the `near_duplicate_groups`."""
    groups = _assign_duplicate_groups(
        documents, similarity, width, miss_rate, block_documents
    )
    key = unique_name("row")
    canonical_keys = groups.filter(col("row") == col("keeper")).select(
        col("row").alias(key)
    )
    # Use the remaining columns to break ties between rows with the same id and text.
    tiebreaker = to_json(struct("*").dropFields("text"))
    deduped = first_per_key(
        documents.withColumn(key, _row_key(documents)), [key], [tiebreaker]
    )
    return deduped.join(canonical_keys, key, "semi").drop(key)


def _row_key(documents: DataFrame) -> Column:
    """Build a key that identifies a row by id and text hash, and sorts by id with nulls last."""
    key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )
    # Match the exact type read back from Parquet, or joining on this key reshuffles the texts.
    return key.cast(documents.select(key).schema.toNullable()[0].dataType)


def _assign_duplicate_groups(
    documents: DataFrame,
    similarity: float,
    width: int,
    miss_rate: float,
    block_documents: int,
) -> DataFrame:
    """Return (row, n_shingles, keeper), mapping each `_row_key` to its canonical row's key."""
    needed = minhash.min_collisions(similarity, miss_rate)
    texts = documents.select(_row_key(documents).alias("row"), "text")
    threshold = Fraction(similarity).limit_denominator(10**6)
    with settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = stash(
            with_struct_fields(texts, _make_sketch_udf(width)("text")).drop("text"),
            "sketches",
        )
        sets = stash(_distinct_sets(sketches), "sets")
        candidates = stash(
            _candidate_clusters(sets, needed, block_documents), "suspects"
        )
        edges = link_similar_within_groups(
            candidates,
            stash(_candidate_shingle_sets(texts, candidates, width), "full-sets"),
            partial(minhash.overlapping, similarity=threshold),
            block_documents,
            partial(_by_rare_shingles, similarity=threshold),
        )
        components = label_components(edges).join(
            candidates.select("node", "row"), "node"
        )
        return _with_canonical_rows(sketches, sets, components)


def _make_sketch_udf(width: int) -> Callable[..., Column]:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = minhash.shingle_sets(texts, width)
        values = minhash.signatures(shingles, offsets)
        sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
        return to_struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=to_list_array(
                values.ravel(), np.arange(len(offsets)) * minhash.COORDINATES
            ),
            digest=pa.array(map(bytes, (values >> 16).astype(np.uint8)), pa.binary()),
        )

    schema = (
        "n_shingles bigint, fingerprint binary, signature array<bigint>, digest binary"
    )
    return make_text_udf(lambda: compute_sketches, schema, _SLICE_BYTES)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate shingle sets, giving each a `node` id, its minimum `row` and a `copies` count."""
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    return by_fingerprint.agg(
        F.min("row").alias("row"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("n_shingles", "signature", "digest")),
    ).withColumn("node", monotonically_increasing_id())


def _candidate_clusters(
    sets: DataFrame, needed: int, block_documents: int
) -> DataFrame:
    """Link nodes with at least `needed` collisions, returning a `group` per connected component."""
    prefixes = stash(_prefixes(sets, needed), "prefixes")
    matches = link_similar_within_groups(
        prefixes.withColumn("group", explode("prefix")).withColumn("size", lit(1)),
        sets.select("node", col("digest").alias("payload")),
        partial(minhash.colliding, needed=needed),
        block_documents,
    )
    clustered = label_components(matches).toDF("node", "group").join(prefixes, "node")
    return clustered.join(sets, "node").select(
        "group", "node", "row", "typicality", _block_weight()
    )


def _prefixes(sets: DataFrame, needed: int) -> DataFrame:
    """Return (node, typicality, prefix) for each node with a non-empty prefix.

    The prefix is the node's shared posting lists, excluding the `needed` - 1 longest.
    """
    nodes = _shared_posting_lists(
        sets.select("node", explode("signature").alias("list"))
    )
    length = size("lists") - needed + 1
    return (
        nodes.filter(length > 0)
        .withColumn("prefix", F.slice("lists", 1, length))
        .drop("lists")
    )


def _shared_posting_lists(postings: DataFrame) -> DataFrame:
    """Collect each node's shared posting `lists` from (node, list, ...), shortest first.

    `typicality` is the total length of those lists. Any extra columns must be constant per node.
    """
    lengths = postings.groupBy("list").agg(count("*").alias("length"))
    shared, metrics = stash_with_metrics(
        lengths.filter("length > 1"), "lists", most=F.max("length")
    )
    hot_lists = hot_keys(
        shared, "list", count=F.sum("length"), at_most=metrics["most"] or 0
    )
    shortest_first = sort_array(collect_list(struct("length", "list")))["list"]
    return (
        salted_join(postings, shared, "list", spread=["node"], hot=hot_lists)
        .groupBy(*postings.drop("list").columns)
        .agg(shortest_first.alias("lists"), F.sum("length").alias("typicality"))
    )


def _block_weight() -> Column:
    return (1 + col("n_shingles") / _SHINGLES_PER_DOCUMENT).alias("size")


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = minhash.shingle_sets(batch, width)
        return to_list_array(shingles.view(np.int64), offsets)

    candidate_texts = first_per_key(texts, ["row"], ["row"]).join(candidates, "row")
    payload = make_text_udf(lambda: compute_shingles, "array<bigint>")("text").alias(
        "payload"
    )
    return candidate_texts.select("node", payload)


def _by_rare_shingles(unsettled: DataFrame, similarity: Fraction) -> DataFrame:
    """Split large clusters into per-shingle groups using prefix and positional filtering.

    A group is formed for each shingle that could be the first an unanchored node (`strays`) shares
    with another node. With shingles sorted rarest first, the overlap of two sets is bounded by the
    number remaining in either from their first common shingle onward. This prunes nearly all
    shingles shared by large clusters of texts that fall just below the similarity threshold.
    """
    exploded = unsettled.select(
        "*", size("payload").alias("n_shingles"), explode("payload")
    )
    cols = "node", "strays", "n_shingles"
    nodes = _shared_posting_lists(
        exploded.select(*cols, xxhash64("group", "col").alias("list"))
    )
    most_frequent_first = posexplode(reverse("lists")).alias("place", "group")
    ranked = nodes.select(*cols, "typicality", most_frequent_first)
    postings = ranked.withColumn("left", col("place").cast("bigint") + 1)

    def is_similar(intersection: Column, union: Column) -> Column:
        return (
            intersection * similarity.denominator
            >= union.cast("bigint") * similarity.numerator
        )

    def could_match(other: Column) -> Column:
        max_intersection = least("left", other["left"])
        union = col("n_shingles") + other["n_shingles"] - max_intersection
        return (col("strays") | other["strays"]) & is_similar(max_intersection, union)

    prefixes = stash(
        postings.filter(is_similar(col("left"), col("n_shingles"))), "rare-shingles"
    )
    stats = prefixes.groupBy("group", "strays", "n_shingles").agg(
        F.max("left").alias("left")
    )
    bounds = stats.groupBy("group").agg(
        collect_list(struct(stats.columns[1:])).alias("offers")
    )
    with_bounds = salted_join(prefixes, bounds, "group", spread=["node"])
    candidates = with_bounds.filter(exists("offers", could_match))
    return candidates.select("group", "node", "typicality", _block_weight())


def _with_canonical_rows(
    sketches: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    min_rows = components.groupBy("name").agg(F.min("row").alias("keeper"))
    canonical_keys = salted_join(
        components.drop("row"), min_rows, "name", spread=["node"]
    )
    duplicates = sets.join(canonical_keys, "node", "left").filter(
        "copies > 1 OR keeper IS NOT NULL"
    )
    return salted_join(
        sketches,
        duplicates.select("fingerprint", coalesce("keeper", "row").alias("keeper")),
        "fingerprint",
        "left",
        spread=["row"],
    ).select("row", "n_shingles", coalesce("keeper", "row").alias("keeper"))
