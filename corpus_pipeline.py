"""Build a training mix from raw documents in five stages, each consuming the previous output.

Usage: `spark-submit corpus_pipeline.py <input table directory> <output path>`.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tweetloom.llm.boilerplate import remove_boilerplate
from tweetloom.llm.decontamination import find_contamination
from tweetloom.llm.mixing import (
    cyclic_weights,
    mix_sources,
    repeat_documents,
    word_count,
)
from tweetloom.llm.near_duplicates import drop_near_duplicates
from tweetloom.llm.quality import GOOD, fit_quality, grade_documents, labels_to_grades
from tweetloom.llm.tables import read_corpus_table
from tweetloom.session import get_session
from tweetloom.sources.scratch import clear_scratch, stash
from tweetloom.sources.tables import write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on `labels` rates more likely good than poor or toxic.

    Null and blank texts are dropped. If no row of `documents` has a usable label, all other
    documents are kept.
    """
    ratings = labels_to_grades(read_corpus_table(spark, sf_dir, "labels"))
    model = fit_quality(read_corpus_table(spark, sf_dir, "documents"), ratings)
    return _apply_stage(
        docs, lambda df: grade_documents(df, model, GOOD).filter("selected")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and recompute `n_chars`.

    Documents left blank by the removal are dropped. Documents with no boilerplate keep their
    text, even if it is null.
    """

    def strip(df: DataFrame) -> DataFrame:
        return remove_boilerplate(df).filter(
            (col("n_removed") == 0) | col("text").rlike(r"\S")
        )

    return _apply_stage(docs, strip).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID per near-duplicate cluster.

    Texts are near duplicates if their Jaccard similarity on 5-word shingles is at least 0.8.
    Blank texts are never near duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a `benchmark` item. Null and empty texts never match.

    The whole document is dropped, not just the matched span, because the answer is often nearby.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_stage(
        docs, lambda df: find_contamination(df, benchmark).filter("n_hit = 0")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, targeting the input's total word count.

    Returns one row per sampled document and `epoch`, using each document at most three times.
    Documents with a null source are treated as a single source.
    """
    return repeat_documents(mix_sources(docs, cyclic_weights(docs), word_count()))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs


def _apply_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to filter rows and update `text`, preserving all other input columns.

    Input columns are packed into a struct to avoid collisions with those that `transform` adds.
    """
    passthrough = struct("*").withField("text", lit("")).alias("others")
    transformed = transform(docs.select("doc_id", "text", "source", passthrough))
    restored = col("others").withField("text", col("text"))
    return transformed.select(restored.alias("row")).select("row.*")


def main(data_dir: str, output_path: str) -> None:
    """Write the training mix to `output_path` and clean up the intermediate tables."""
    spark = get_session()
    try:
        write_table(run(spark, data_dir), output_path)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main(*sys.argv[1:])
