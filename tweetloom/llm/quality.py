"""Document quality grading using ordinal regression on hashed text features.

A text's terms are its words, symbol runs and word prefixes, plus a marker for each repeated word.
A term emits one feature for each of the `_TERM_FREQUENCY_THRESHOLDS` that its relative frequency
reaches, the first of which indicates presence. This lets a single word affect a long text's score,
and lets a frequent symbol be weighted differently from an isolated one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, when, xxhash64

from tweetloom.llm.columnar import (
    to_list_array,
    to_struct_array,
    list_values,
    segment_ids,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from tweetloom.llm.ordinal import fit_ordinal, sigmoid
from tweetloom.llm.words import ALPHANUMERIC_OR_SYMBOLS, TokenBatch, mix64, split_words

TOXIC, POOR, GOOD = 0, 1, 2

_TERM_BITS = 22
_TERM_FREQUENCY_THRESHOLDS = (0, 1 / 32, 1 / 4)
_STEM_BYTES = (4, 5, 6)
_NUM_FEATURES = len(_TERM_FREQUENCY_THRESHOLDS) << _TERM_BITS
_PADDING_TERM = 0

_MODEL_SCHEMA = "features array<int>, weights array<double>, thresholds array<double>, grades array<double>"


@dataclass(frozen=True)
class QualityModel:
    """Selected `features`, their `weights`, and the `thresholds` between consecutive `grades`."""

    features: list[int]
    weights: list[float]
    thresholds: list[float]
    grades: list[float]


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map binary labels to (doc_id, grade): `TOXIC` if toxic, else `POOR` or `GOOD` by quality.

    The grade is null if a label needed to determine it is null.
    """
    quality_grade = when(col("quality") == 0, POOR).when(col("quality") != 0, GOOD)
    grade = when(col("toxic") != 0, TOXIC).when(col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    sample_rows: int = 20_000,
    sample_features: int = 12_000_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on `documents` (doc_id, text) and `ratings` (doc_id, grade) on any numeric scale.

    Training runs in a single task on a sample chosen by id hash, capped at `sample_rows` full texts
    and `sample_features` total features. A document with multiple ratings uses the lowest. Rows
    with a null id, grade or text are dropped, and texts are deduplicated.
    """
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    min_grades_df = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(*sample_order)
    )
    texts_df = documents.select("doc_id", "text").dropna()
    sample_df = texts_df.join(broadcast(min_grades_df.limit(sample_rows)), "doc_id")
    deduped_df = sample_df.groupBy("text").agg(
        *(F.min(c).alias(c) for c in ("doc_id", "grade"))
    )
    features_df = deduped_df.select(
        "doc_id",
        "grade",
        make_text_udf(_make_featuriser, "array<int>")("text").alias("features"),
    )
    window = Window.orderBy(*sample_order, "features").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_df = features_df.withColumn(
        "so_far", F.sum(size("features")).over(window)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            grades, ranks = np.unique(rows["grade"].to_numpy(), return_inverse=True)
            params = (
                *fit_ordinal(*list_values(rows["features"]), ranks, penalty),
                grades,
            )
            yield pa.record_batch(
                [[param] for param in params], list(QualityModel.__annotations__)
            )

    models = (
        cumulative_df.filter(col("so_far") <= sample_features)
        .mapInArrow(fit, _MODEL_SCHEMA)
        .collect()
    )
    return QualityModel(*models[0]) if models else QualityModel([], [], [], [])


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or overwrite the columns `expected_grade`, `tail_probability` and `selected`.

    The tail probability is P(grade >= `min_grade`), and a document is selected if it is at least
    `min_probability`. Each row is graded independently on its full text. Null or blank texts get
    null scores and are not selected. A model trained on no ratings also returns null scores, but
    selects all non-blank texts.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    thresholds = np.array([-np.inf, *model.thresholds, np.inf])
    grades = np.array(model.grades)

    def make_grader() -> Callable[[pa.Array], pa.Array]:
        weights = np.zeros(_NUM_FEATURES, np.float32)
        active_features = np.array(model_broadcast.value[0], np.int64)
        weights[active_features] = model_broadcast.value[1]
        term_mask = np.zeros(1 << _TERM_BITS, bool)
        term_mask[active_features // len(_TERM_FREQUENCY_THRESHOLDS)] = True

        def grade_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts, ALPHANUMERIC_OR_SYMBOLS)
            text_ids, features = _extract_features(words, term_mask)
            scores = np.bincount(text_ids, weights[features], len(texts))
            grade_probs = -np.diff(sigmoid(scores[:, None] - thresholds))[
                :, : len(grades)
            ]
            tail_probs = grade_probs[:, grades >= min_grade].sum(axis=1)
            is_blank = np.diff(words.bounds) == 0
            is_untrained = not len(grades)
            return to_struct_array(
                expected_grade=pa.array(
                    (grade_probs * grades).sum(axis=1), mask=is_blank | is_untrained
                ),
                tail_probability=pa.array(tail_probs, mask=is_blank | is_untrained),
                selected=~is_blank & ((tail_probs >= min_probability) | is_untrained),
            )

        return grade_batch

    schema = "expected_grade double, tail_probability double, selected boolean"
    return with_struct_fields(documents, make_text_udf(make_grader, schema)("text"))


def _make_featuriser() -> Callable[[pa.Array], pa.Array]:
    all_terms_mask = np.ones(1 << _TERM_BITS, bool)

    def featurise(texts: pa.Array) -> pa.Array:
        text_ids, features = _extract_features(
            split_words(texts, ALPHANUMERIC_OR_SYMBOLS), all_terms_mask
        )
        return to_list_array(
            features, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )

    return featurise


def _extract_features(
    words: TokenBatch, term_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, feature) pairs for terms in `term_mask` and for repeated words."""
    text_ids = segment_ids(words.bounds)
    ids = words.ids
    keys = []
    for terms in _iter_terms(words):
        positions = np.flatnonzero((term_mask[terms] & (terms != _PADDING_TERM))[ids])
        keys.append(text_ids[positions] << _TERM_BITS | terms[ids[positions]])
    # Look back up to two tokens, since a symbol run may separate repeated words.
    # `_PADDING_TERM` also serves as the repeated-word marker.
    is_repeat = ((ids[2:] == ids[1:-1]) | (ids[2:] == ids[:-2])) & (
        text_ids[2:] == text_ids[:-2]
    )
    keys.append(text_ids[2:][is_repeat] << _TERM_BITS | _PADDING_TERM)

    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_idx, term_ids = np.divmod(unique_keys, 1 << _TERM_BITS)
    key_idx, level = np.nonzero(
        (counts / np.diff(words.bounds)[text_idx])[:, None]
        >= _TERM_FREQUENCY_THRESHOLDS
    )
    return text_idx[key_idx], (
        term_ids[key_idx] * len(_TERM_FREQUENCY_THRESHOLDS) + level
    ).astype(np.int32)


def _iter_terms(words: TokenBatch) -> Iterator[np.ndarray]:
    """Yield term ids for whole words, then per prefix length (`_PADDING_TERM` if too short)."""

    def to_term_ids(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int64)

    yield to_term_ids(words.vocabulary_hashes())
    data, offsets = text_bytes(words.vocabulary)
    prefixes = np.zeros(len(words.vocabulary), np.uint64)
    for length in range(1, max(_STEM_BYTES) + 1):
        prefixes = (
            prefixes << np.uint64(8)
            | data[np.minimum(offsets[:-1] + length, offsets[1:]) - 1]
        )
        if length in _STEM_BYTES:
            yield np.where(
                np.diff(offsets) >= length, to_term_ids(mix64(prefixes)), _PADDING_TERM
            )
