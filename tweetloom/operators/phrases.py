"""Distributed multi-pattern substring matching."""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit

from tweetloom.operators.skew import explode_salts, hot_keys, hash_salt


def find_phrases(
    texts: DataFrame, phrases: DataFrame, key: str, spread: Sequence[str]
) -> DataFrame:
    """Join each row of `texts` to every `phrase` with the same `key` that occurs in its `content`.

    A task scans each text once for all of its phrases (Aho-Corasick). Hot keys are salted on both
    sides, so no task receives all rows of either side. `content` is dropped from the result.
    """
    output_cols = texts.drop("content").columns

    def match_phrases(text_batch: pa.Table, phrase_batch: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton()
        for phrase_index, phrase in enumerate(phrase_batch["phrase"].to_pylist()):
            automaton.add_word(phrase, phrase_index)
        automaton.make_automaton()
        text_indices, phrase_indices = [], []
        for text_index, content in enumerate(
            text_batch["content"].to_pylist() if automaton else ()
        ):
            matched_indices = {
                phrase_index for _, phrase_index in automaton.iter(content or "")
            }
            text_indices += [text_index] * len(matched_indices)
            phrase_indices += matched_indices
        matches = text_batch.select(output_cols).take(
            pa.array(text_indices, pa.int64())
        )
        return matches.append_column(
            "phrase", phrase_batch["phrase"].take(pa.array(phrase_indices, pa.int64()))
        )

    hot_text_keys = hot_keys(texts, key)
    hot_phrase_keys = hot_keys(phrases, key)

    def salt_and_group(
        df: DataFrame, salt_col: str, other_salt_col: str, hash_cols: Sequence[str]
    ) -> GroupedData:
        df = hot_text_keys.with_salts(df, [key], "text_block")
        df = hot_phrase_keys.with_salts(df, [key], "phrase_block")
        salted = df.withColumn(salt_col, hash_salt(col(salt_col), hash_cols))
        replicated = salted.withColumn(
            other_salt_col, explode_salts(col(other_salt_col))
        )
        return replicated.groupBy(key, "text_block", "phrase_block")

    left = salt_and_group(texts, "text_block", "phrase_block", spread)
    right = salt_and_group(phrases, "phrase_block", "text_block", ["phrase"])
    schema = texts.select(*output_cols, lit("").alias("phrase")).schema.toNullable()
    return left.cogroup(right).applyInArrow(match_phrases, schema)
