"""Corpus report queries. Each takes a Spark session and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tweetloom.llm.boilerplate import remove_boilerplate
from tweetloom.llm.decontamination import find_contamination
from tweetloom.llm.language import fit_languages, identify_languages
from tweetloom.llm.mixing import cyclic_weights, mix_sources, word_count
from tweetloom.llm.near_duplicates import near_duplicate_groups
from tweetloom.llm.neighbours import index_vectors, nearest_neighbours
from tweetloom.llm.quality import GOOD, fit_quality, grade_documents, labels_to_grades
from tweetloom.llm.tables import read_corpus_table


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and count the removed lines per document."""
    cleaned_df = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% `held_out` from training for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % 5
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    predictions_df = identify_languages(
        documents, fit_languages(documents.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with the benchmark: matched words, spans and items."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, capped at 3 epochs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixed_df = mix_sources(documents, cyclic_weights(documents), word_count())
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        index_vectors(vectors), vectors.filter(col("vec_id") % 20 == 0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 5-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, from 0 (toxic) to 2 (good), and P(good)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    )
    graded_df = grade_documents(documents, model, GOOD)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "selected")
