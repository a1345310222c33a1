"""Tests for exact deduplication and the Bloom filter that selects which rows to shuffle."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from billsift.llm import queries
from billsift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from billsift.operators.bloom import BloomFilter
from tests.llm.support import (
    documents,
    ids_and_texts,
    edge_case_rows,
    make_prose,
    run_sql,
)
from tests.support import assert_same_rows

ROWS = [
    *((doc_id, make_prose(doc_id)) for doc_id in range(200)),
    *((doc_id, make_prose("hot")) for doc_id in range(200, 300)),
    (300, make_prose(7) + " "),
    (301, make_prose(7).upper()),
    (None, make_prose(8)),
    *edge_case_rows(),
]


@pytest.mark.usefixtures("at_any_size")
def test_duplicate_groups_match_reference_window_query(spark):
    docs = documents(spark, ROWS)
    arrow_docs = docs.select("doc_id", "text").toArrow()
    expected = run_sql(
        queries.load_sql_definition(queries.exact_copies), documents=arrow_docs
    )
    assert_same_rows(find_exact_duplicates(docs), expected)


def test_keeps_one_complete_row_per_text(spark):
    max_id_row_by_text = {}
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0)):
        max_id_row_by_text[text or ""] = (doc_id, text)
    assert_same_rows(
        ids_and_texts(drop_exact_duplicates(documents(spark, ROWS))),
        list(max_id_row_by_text.values()),
    )


def test_bloom_filter_avoids_shuffling_most_unique_rows(spark, capsys):
    hash_col = xxhash64(when(col("id") < 1000, col("id") % 500).otherwise(col("id")))
    df = spark.range(20_000)
    unique_df, candidates_df = BloomFilter.of_repeats(df, hash_col, 20_000).split(
        df, hash_col
    )
    assert candidates_df.where("id < 1000").count() == 1000
    assert 0.98 * 19_000 < unique_df.count() == 20_000 - candidates_df.count()
    unique_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
