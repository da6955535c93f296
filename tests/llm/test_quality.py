"""Test ordinal regression and evaluate the quality classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import make_df, random_words, with_conflicting_columns
from tweetloom.llm import quality
from tweetloom.llm.columnar import lengths_to_offsets
from tweetloom.llm.ordinal import fit_ordinal
from tweetloom.llm.tables import SCHEMAS, read_corpus_table

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_ordinal_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 0.7, 0, 0, 0])
    thresholds = [-1, 0.5, 2]
    features = rng.random((30_000, len(weights))) < 0.3
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        np.nonzero(features)[1],
        lengths_to_offsets(features.sum(axis=1)),
        ranks,
        penalty=10,
    )
    assert np.bincount(*fitted[:2], len(weights)) == pytest.approx(weights, abs=0.1)
    assert fitted[2] == pytest.approx(thresholds, abs=0.1)


def test_converts_labels_to_grades(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, 1, None), (6, None, 0)]
    ratings_df = quality.labels_to_grades(make_df(spark, labels, SCHEMAS["labels"]))
    assert [row.grade for row in ratings_df.collect()] == [2, 1, 0, 0, None, None]


def test_held_out_accuracy(spark, large_dir):
    documents_df = read_corpus_table(spark, large_dir, "documents")
    ratings_df = quality.labels_to_grades(read_corpus_table(spark, large_dir, "labels"))
    model = quality.fit_quality(documents_df, ratings_df.filter("doc_id % 4 != 0"))
    held_out_df = documents_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")
    by_grade = quality.grade_documents(held_out_df, model, quality.GOOD).groupBy(
        "grade"
    )
    metrics_df = by_grade.agg(avg(col("selected").cast("int")), avg("expected_grade"))
    _, selection_rates, mean_grades = zip(*sorted(metrics_df.collect()))
    assert (
        selection_rates[quality.GOOD] > 0.97
        and max(selection_rates[: quality.GOOD]) < 0.1
    )
    assert mean_grades == pytest.approx((0, 1, 2), abs=0.35)


def test_handles_five_grades_and_edge_case_rows(spark, strained):
    keywords = ["awful", "weak", "fair", "fine", "superb"]
    train_rows = [
        (doc_id, " ".join([keywords[doc_id % 5], *random_words(doc_id, 40)]))
        for doc_id in range(400)
    ]
    ratings = [(doc_id, 10 * (doc_id % 5)) for doc_id in range(400)]
    train_rows += [(None, "superb"), (400, None), (401, ""), train_rows[0]]
    ratings += [(None, 0), (400, 70), (5, None), (0, 40), (999, 90)]
    model = quality.fit_quality(
        with_conflicting_columns(make_df(spark, train_rows)),
        make_df(spark, ratings, RATINGS_SCHEMA).withColumn("text", lit(1)),
    )
    assert model.grades == [0, 10, 20, 30, 40]
    assert model.thresholds == sorted(model.thresholds)

    held_out_texts = [
        " ".join([*random_words(-1, 40), keyword]) for keyword in keywords
    ]
    held_out_texts += [
        " ".join([*random_words(-2, 300_000), "superb"]),
        None,
        "",
        " \n",
    ]
    graded_df = quality.grade_documents(
        with_conflicting_columns(make_df(spark, enumerate(held_out_texts))), model, 25
    )
    rows = graded_df.select("expected_grade", "tail_probability", "selected").collect()
    assert [row[0] for row in rows[:6]] == pytest.approx([0, 10, 20, 30, 40, 40], abs=3)
    assert [row.selected for row in rows[:6]] == [False] * 3 + [True] * 3
    assert rows[6:] == [(None, None, False)] * 3


@pytest.mark.parametrize(
    ("rated", "figures"), [([], (None, None, True)), ([(1, 1)], (1, 0, False))]
)
def test_handles_insufficient_training_data(spark, rated, figures):
    documents_df = make_df(spark, [(1, "some text")])
    model = quality.fit_quality(documents_df, make_df(spark, rated, RATINGS_SCHEMA))
    assert quality.grade_documents(documents_df, model, 2).first()[2:] == figures
    assert quality.grade_documents(make_df(spark, []), model, 2).collect() == []
