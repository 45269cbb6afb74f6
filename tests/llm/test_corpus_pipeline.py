"""Test that each pipeline stage handles its injected defects and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from blotter.llm.tables import DOCUMENT_COLUMNS
from blotter.sources.tables import write_table
from tests.llm.corpus import (
    token_ids_to_bytes,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    write_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PASSAGE = generate_text(1, 60)
QUESTION = generate_text(2, 20)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 150), None if doc_id % 9 == 0 else "en")
    for doc_id in range(100, 200)
]
INJECTED_DOCS = [
    (200, generate_text(3, 80, "ко ша ми ру ло не"), None),
    (201, generate_text(100, 150)),
    (202, generate_text(101, 150) + " one more"),
    (203, f"{generate_text(203, 90)}\n{PASSAGE}"),
    (204, f"{PASSAGE}\n{generate_text(204, 90)}"),
    (205, f"{generate_text(205, 90)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    unlabelled_rows = [(*row, None) for row in make_edge_case_rows()]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + INJECTED_DOCS + unlabelled_rows,
        [(1, QUESTION)],
    )


def test_stage_outputs_are_correct_and_survive_executor_loss(
    spark, corpus_dir, tmp_path, as_if_large
):
    expected_dropped_ids = {
        "language_id": {1, 2, 3, 6, 7, 200},
        "near_dedup": {201, 202},
        "decontamination": {205},
    }
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, with_conflicting_columns(docs_df), corpus_dir)
        before, after = docs_df.collect(), result_df.collect()
        assert (
            result_df.dtypes == docs_df.dtypes
            and tuple(result_df.columns) == DOCUMENT_COLUMNS
        )
        assert {row.doc_id for row in before} - {
            row.doc_id for row in after
        } == expected_dropped_ids.get(name, set())
        assert {row.doc_id for row in set(after) - set(before)} == (
            {203, 204} if name == "substring_dedup" else set()
        )
        assert all(row.n_chars == len(row.text) for row in after)

        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        docs_df = write_table(result_df, f"{tmp_path}/{name}")
        assert_same_rows(docs_df, after)


def test_packed_token_ids_match_cleaned_texts(spark, corpus_dir):
    expected = {row[:2] for row in CLEAN_DOCS} | {
        row for row in make_edge_case_rows() if row[1] and row[0] not in (3, 6, 7)
    }
    expected |= {(203, generate_text(203, 90) + "\n"), (204, generate_text(204, 90))}
    tokenized = [
        (doc_id, [*get_reference_token_ids(text), 1]) for doc_id, text in expected
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "start", "ids"),
        [
            (doc_id, start, token_ids_to_bytes(ids[start : start + 2048]))
            for doc_id, ids in tokenized
            for start in range(0, len(ids), 2048)
        ],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
