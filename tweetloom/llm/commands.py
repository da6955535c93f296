"""CLI commands for the corpus operators. Each reads Parquet tables and writes to a new directory."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import SparkSession

from tweetloom.catalog import get_queries
from tweetloom.cli import run_command
from tweetloom.llm.boilerplate import remove_boilerplate
from tweetloom.llm.chat import ChatTemplate, format_conversations
from tweetloom.llm.decontamination import find_contamination, remove_spans
from tweetloom.llm.fixity import audit_merkle_trees, write_merkle_trees
from tweetloom.llm.language import fit_languages, identify_languages
from tweetloom.llm.mixing import mix_sources, repeat_documents, word_count
from tweetloom.llm.near_duplicates import drop_near_duplicates
from tweetloom.llm.neighbours import index_vectors, measure_recall, nearest_neighbours
from tweetloom.llm.quality import fit_quality, grade_documents
from tweetloom.llm.token_counts import apply_edits, count_tokens, read_ranks
from tweetloom.llm.warc import pack_archives, write_archives
from tweetloom.sources.files import require_writable
from tweetloom.sources.tables import write_with_metrics, write_table

log = logging.getLogger(__name__)

REPORTS = get_queries("llm")


def grade(
    spark: SparkSession, documents: str, ratings: str, output: str, *, min_grade: float
) -> None:
    """Train a quality model on a rated subset (doc_id, grade) and grade all documents."""
    require_writable(spark, False, output)
    corpus = spark.read.parquet(documents)
    model = fit_quality(corpus, spark.read.parquet(ratings))
    write_table(grade_documents(corpus, model, min_grade), output)


def languages(spark: SparkSession, documents: str, labelled: str, output: str) -> None:
    """Identify each document's language using models trained on labelled texts (text, lang)."""
    require_writable(spark, False, output)
    models = fit_languages(spark.read.parquet(labelled))
    write_table(identify_languages(spark.read.parquet(documents), models), output)


def boilerplate(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    min_sites: int = 5,
    site: str = "source",
) -> None:
    """Remove boilerplate lines shared across many sites."""
    require_writable(spark, False, output)
    write_table(
        remove_boilerplate(spark.read.parquet(documents), min_sites, site), output
    )


def dedup(
    spark: SparkSession, documents: str, output: str, *, similarity: float = 0.8
) -> None:
    """Deduplicate documents, keeping one per cluster of near duplicates."""
    require_writable(spark, False, output)
    write_table(drop_near_duplicates(spark.read.parquet(documents), similarity), output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    *,
    window: int = 10,
) -> None:
    """Remove passages that match a benchmark (item_id, text) and record their spans."""
    require_writable(spark, False, output)
    annotated = find_contamination(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window
    )
    write_table(annotated.withColumn("text", remove_spans()), output)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    *,
    max_epochs: float = 3,
    share: float = 1,
    seed: int = 0,
) -> None:
    """Resample documents so that word counts per source match target weights (source, weight)."""
    require_writable(spark, False, output)
    corpus = spark.read.parquet(documents)
    target_weights = spark.read.parquet(weights)
    mixed = mix_sources(corpus, target_weights, word_count(), max_epochs, share, seed)
    write_table(repeat_documents(mixed), output)


def neighbours(
    spark: SparkSession,
    vectors: str,
    queries: str,
    output: str,
    *,
    count: int = 20,
    min_recall: float = 0,
) -> bool:
    """Find each query's nearest neighbours. Verify the minimum recall, if set, by brute force."""
    require_writable(spark, False, output)
    index = index_vectors(spark.read.parquet(vectors))
    query_vectors = spark.read.parquet(queries)
    results = write_table(nearest_neighbours(index, query_vectors, count), output)
    if not min_recall:
        return True
    recall = measure_recall(index, query_vectors, results, count)
    log.info("recall: %.4f", recall)
    return recall >= min_recall


def chat(
    spark: SparkSession,
    turns: str,
    output: str,
    *,
    opening: str = ChatTemplate.opening,
    divider: str = ChatTemplate.divider,
    closing: str = ChatTemplate.closing,
) -> None:
    """Format conversations (conv_id, turn, role, text) as training text with a loss mask."""
    require_writable(spark, False, output)
    template = ChatTemplate(opening, divider, closing)
    write_table(format_conversations(spark.read.parquet(turns), template), output)


def tokens(
    spark: SparkSession, documents: str, output: str, *, vocabulary: str
) -> None:
    """Count each document's tokens and store the state needed to recount after edits."""
    write_table(
        count_tokens(spark.read.parquet(documents), read_ranks(vocabulary)), output
    )


def edit(
    spark: SparkSession,
    counted: str,
    output: str,
    *,
    vocabulary: str,
    edits: str = "edits",
) -> None:
    """Apply a column of edits to token-counted documents, re-encoding only the affected text."""
    write_table(
        apply_edits(spark.read.parquet(counted), edits, read_ranks(vocabulary)), output
    )


def archive(spark: SparkSession, pages: str, output: str, *, captured_at: str) -> None:
    """Write pages (page_id, url, html) as WARC files. The capture time zone defaults to UTC."""
    timestamp = datetime.fromisoformat(captured_at)
    archives = pack_archives(
        spark.read.parquet(pages), timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    )
    write_archives(archives, output)


def audit(spark: SparkSession, replicas: str, output: str) -> bool:
    """Compare WARC replicas, given as name=folder,name=folder. Fails if it finds any faults."""
    replica_specs = [replica.partition("=") for replica in replicas.split(",")]
    replica_paths = {name: path for name, _, path in replica_specs if name and path}
    if len(replica_paths) < max(len(replica_specs), 2):
        raise ValueError(
            "give two or more replicas as name=folder, each with a name of its own"
        )
    require_writable(spark, False, output)
    faults = audit_merkle_trees(
        write_merkle_trees(spark, replica_paths, f"{output}/trees"), list(replica_paths)
    )
    _, metrics = write_with_metrics(faults, f"{output}/faults")
    log.info("faults: %d", metrics["rows"])
    return not metrics["rows"]


def report(
    spark: SparkSession, name: Literal[*REPORTS], data_dir: str, output: str
) -> None:
    """Run the named report on a directory of corpus tables and write the result."""
    require_writable(spark, False, output)
    write_table(REPORTS[name](spark, data_dir), output)


COMMANDS = (
    grade,
    languages,
    boilerplate,
    dedup,
    decontaminate,
    mix,
    neighbours,
    chat,
    tokens,
    edit,
    archive,
    audit,
    report,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    return run_command("tweetloom.llm", COMMANDS, REPORTS, argv)
