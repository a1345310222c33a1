"""Tests for the corpus pipeline, with synthetic documents for each filter stage to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from billsift.operators.staging import stage
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    make_prose,
    read_sample_table,
)

QUESTION = make_prose("question", 20)
PARAGRAPH = make_prose("paragraph", 70)
CLEAN_DOCS = [(doc_id, make_prose(doc_id, 120)) for doc_id in range(100)]
BAD_DOCS_BY_STAGE = {
    "quality": [
        (100 + n, make_prose(-n).upper().replace(" ", "!! $$ ")) for n in range(20)
    ],
    "line_dedup": [(200, CLEAN_DOCS[0][1])],
    "near_dedup": [(300, replace_random_words(CLEAN_DOCS[1][1], 0, 1))],
    "decontamination": [(400, f"{make_prose(400)} {QUESTION}")],
}
SHARED_PARAGRAPH_DOCS = [
    (doc_id, f"{make_prose(doc_id)}\n{PARAGRAPH}") for doc_id in (500, 501)
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    rows = [
        *CLEAN_DOCS,
        *SHARED_PARAGRAPH_DOCS,
        *edge_case_rows(),
        *(row for rows in BAD_DOCS_BY_STAGE.values() for row in rows),
    ]
    docs = documents(spark, rows).selectExpr("*", "length(text) AS n_chars")
    expected_ids = {doc_id for doc_id, text in rows if text and text.strip()}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, transform in filters:
        input_dtypes, docs = docs.dtypes, stage(transform(spark, docs, data_dir))
        expected_ids -= {doc_id for doc_id, _ in BAD_DOCS_BY_STAGE[name]}
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids, name

    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert all(
        docs_by_id[doc_id][0] == text
        for doc_id, text in [*CLEAN_DOCS, SHARED_PARAGRAPH_DOCS[0]]
    )
    assert docs_by_id[501] == (make_prose(501), len(make_prose(501)))
    assert {
        piece.doc_id for piece in pack(spark, docs, data_dir).collect()
    } == expected_ids


def test_pipeline_handles_empty_input(spark, small_dir, data_dir):
    empty_table = read_sample_table(small_dir, "documents").slice(0, 0)
    pq.write_table(empty_table, f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
