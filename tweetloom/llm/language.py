"""Language identification by selecting the language model that best compresses each text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    octet_length,
    when,
    xxhash64,
)

from tweetloom.llm.columnar import (
    to_struct_array,
    byte_lengths,
    slice_by_size,
    segment_sums,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from tweetloom.llm.context_tree import MAX_ORDER, ContextTree, extract_ngrams
from tweetloom.operators.skew import broadcast_if_small
from tweetloom.sources.scratch import stash_with_metrics

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-grams of `order` + 1 bytes, and their counts."""

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    sample_texts: int = 1000,
    sample_bytes: int = 16 << 20,
) -> LanguageModels:
    """Count byte n-grams for each `lang` in `labelled` (text, lang).

    Counts come from a hash-based sample of about `sample_texts` whole texts per language. Each
    language is capped at an equal share of `sample_bytes`, which bounds the model size.
    Null labels and null or empty texts are ignored, and duplicate texts count once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in slice_by_size(byte_lengths(texts)):
                    ngrams, counts = np.unique_counts(
                        extract_ngrams(*text_bytes(texts[rows]), order)
                    )
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": ngrams, "count": counts}
                    )

    sample = _sample_texts(labelled, sample_texts, sample_bytes)
    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    table = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_rows = table.filter(pc.field("lang") == lang)
        counts[lang] = lang_rows["gram"].to_numpy(), lang_rows["count"].to_numpy()
    return LanguageModels(order, counts)


def _sample_texts(labelled: DataFrame, target_count: int, max_bytes: int) -> DataFrame:
    size = octet_length("text")
    unit_hash = xxhash64("text") / 2.0**64 + 0.5
    texts = labelled.select("lang", "text").dropna().filter(size > 0)
    lang_counts, metrics = stash_with_metrics(
        texts.groupBy("lang").agg(approx_count_distinct("text").alias("texts")),
        "languages",
    )
    quota = max_bytes / max(metrics["rows"], 1)
    joined = texts.join(broadcast_if_small(lang_counts, metrics["rows"]), "lang")
    sample = joined.filter(
        (unit_hash * col("texts") <= target_count) & (size <= quota)
    ).distinct()
    cumulative_bytes = F.sum(size).over(Window.partitionBy("lang").orderBy(unit_hash))
    return sample.withColumn("so_far", cumulative_bytes).filter(col("so_far") <= quota)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `bits_per_byte`, computed from the full `text`.

    The prediction is the language with the shortest code length, with ties broken by name. `score`
    is its posterior probability under a uniform prior. Texts that are null or have no letters get
    `UNDETERMINED`, score 0 and null `bits_per_byte`, as do all texts if there are no models.
    """
    order = models.order
    labels = pa.array([*models.counts, UNDETERMINED])
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        list(models.counts.values())
    )

    def build_predictor() -> Callable[[pa.Array], pa.Array]:
        trees = [
            ContextTree(ngrams, counts, order)
            for ngrams, counts in broadcast_counts.value
        ]

        def predict_batch(texts: pa.Array) -> pa.Array:
            data, offsets = text_bytes(texts)
            encoded = pa.array(extract_ngrams(data, offsets, order)).dictionary_encode()
            vocab = encoded.dictionary.to_numpy()
            ids = encoded.indices.to_numpy().astype(np.intp)
            bits = np.zeros((max(len(trees), 1), len(texts)))
            for lang_bits, tree in zip(bits, trees):
                lang_bits[:] = segment_sums(tree.code_lengths(vocab)[ids], offsets)
            min_bits = bits.min(axis=0)
            sizes = np.diff(offsets)
            unknown = (sizes == 0) | (not trees)
            return to_struct_array(
                lang_pred=labels.take(
                    np.where(unknown, len(trees), bits.argmin(axis=0))
                ),
                score=np.where(unknown, 0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
                bits_per_byte=pa.array(min_bits / np.maximum(sizes, 1), mask=unknown),
            )

        return predict_batch

    predict = make_text_udf(
        build_predictor, "lang_pred string, score double, bits_per_byte double"
    )
    return with_struct_fields(
        documents, predict(when(col("text").rlike(r"\p{L}"), col("text")))
    )
