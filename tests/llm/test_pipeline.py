"""Test the corpus pipeline on sample data with synthetic rows injected before each stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_df,
    random_words,
    with_conflicting_columns,
)
from tweetloom.llm.tables import SCHEMAS, read_corpus_table
from tweetloom.sources.scratch import stash


def test_each_stage_filters_targeted_rows_and_keeps_valid_rows(spark, sample_dir):
    def make_text(seed: int) -> str:
        return " ".join(random_words(seed, 200))

    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    cases_by_stage = {
        "quality": [(-1, None), (-2, ""), (-3, " | ".join(random_words(0, 200)))],
        "line_dedup": [(-10 - i, f"{make_text(i)}\nFooter") for i in range(5)]
        + [(-15, "Footer")],
        "near_dedup": [
            (-22, make_text(20)),
            (-22, make_text(20)),
            (-21, make_text(20)),
            (-20, f"{make_text(20)} too"),
        ],
        "decontamination": [
            (-30, f"{make_text(30)} {benchmark_text}"),
            (None, make_text(31)),
            (-32, None),
        ],
        "mixing": [],
    }
    documents_df = with_conflicting_columns(
        read_corpus_table(spark, sample_dir, "documents")
    )
    outputs = {}
    columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        injected_rows = [
            (*row, None, f"site{row[0]}", None) for row in cases_by_stage[name]
        ]
        documents_df = documents_df.union(
            with_conflicting_columns(
                make_df(spark, injected_rows, SCHEMAS["documents"])
            )
        )
        input_rows = documents_df.collect()
        documents_df = stash(stage(spark, documents_df, sample_dir), name)
        outputs[name] = documents_df.collect()
        if name != "mixing":
            assert documents_df.columns == columns
            assert {
                row[column] for row in outputs[name] for column in CONFLICTING_COLUMNS
            } == {"own"}
            assert 0.7 * len(input_rows) < len(outputs[name]) < len(input_rows)

    def count_doc_ids(name: str) -> Counter:
        return Counter(row.doc_id for row in outputs[name])

    assert not {-1, -2, -3} & count_doc_ids("quality").keys()
    deduplicated = {
        row.doc_id: (row.text, row.n_chars)
        for row in outputs["line_dedup"]
        if row.doc_id < 0
    }
    assert deduplicated == {
        -10 - i: (make_text(i), len(make_text(i))) for i in range(5)
    }
    assert [count_doc_ids("near_dedup")[doc_id] for doc_id in (-22, -21, -20, -10)] == [
        1,
        0,
        0,
        1,
    ]
    assert [
        count_doc_ids("decontamination")[doc_id] for doc_id in (-30, None, -32, -22)
    ] == [0, 1, 1, 1]
    word_counts = [
        sum(len((r.text or "").split()) for r in rows)
        for rows in (input_rows, outputs["mixing"])
    ]
    assert abs(word_counts[1] / word_counts[0] - 1) < 0.03
    assert max(count_doc_ids("mixing").values()) == 3


def test_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        make_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
