"""Test that stage changes propagate to the packed sequences. Toxic text and PII are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from wardstar.llm.jobs import PACKING_TOKENIZER, get_tokenizer_path
from wardstar.scratch import materialize


def write_corpus(spark, folder, rows):
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    original = generate_text(10, 200)
    rows = [
        (10, original),
        (11, original.replace(" ", "\n")),
        (12, replace_random_words(original, 0, 2)),
    ]
    rows += [
        (13, "You utter moron."),
        (14, "write to jo@example.org soon"),
        *make_edge_case_documents(),
    ]
    df = source_df = write_corpus(spark, tmp_path, rows)

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, df = df, materialize(stage(spark, df, str(tmp_path)))
        assert df.dtypes == source_df.dtypes
        removed_ids.append(
            {row[0] for row in previous_df.collect()} - {row[0] for row in df.collect()}
        )
    assert removed_ids == [{13}, {2, 11, None}, {3, 12}, set()]
    assert df.filter("doc_id = 5").count() == 1
    assert df.filter("NOT n_chars <=> length(text)").isEmpty()

    pieces = corpus_pipeline.STAGES[-1][1](spark, df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in df.collect()}
    (ids,) = [np.frombuffer(piece.ids, "<u4") for piece in pieces if piece.doc_id == 14]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert tokenizer.decode(ids[:-1].tolist()) == "write to <EMAIL> soon"


def test_exact_dedup_matches_on_text_with_null_and_duplicate_ids(spark):
    unique_rows = [
        (1, "a\tb"),
        (2, "c \r\n\x0b d "),
        (None, "e\xa0\x85\x0cf"),
        (3, None),
    ]
    duplicates = [(2, "a  b"), (None, "c d "), (4, ""), *unique_rows]
    documents_df = create_documents_df(spark, unique_rows + duplicates).withColumn(
        "key", F.create_map(F.lit(1), F.lit(2))
    )
    deduped_df = corpus_pipeline.drop_exact_copies(spark, documents_df, "")
    assert deduped_df.dtypes == documents_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), unique_rows)


def test_near_dedup_preserves_distinct_texts_with_same_id(spark):
    original = generate_text(1, 200)
    unique_rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(2, 10)]
    unique_rows += [(1, original), (None, generate_text(0, 30))]
    near_duplicates = [
        (doc_id, replace_random_words(original, doc_id, 1)) for doc_id in range(2, 11)
    ]
    documents_df = create_documents_df(spark, unique_rows * 2 + near_duplicates)
    deduped = corpus_pipeline.drop_near_copies(spark, documents_df, "")
    deduped = [(row.doc_id, row.text) for row in deduped.collect()]
    assert all(deduped.count(row) == 1 for row in unique_rows)
    assert near_duplicates[-1] not in deduped


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
