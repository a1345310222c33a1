"""Tests for the corpus queries: parity with reference SQL, empty inputs and physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from billsift.llm import queries
from tests.llm.support import run_sql, read_sample_table
from tests.support import assert_same_rows

TABLES = ("documents", "benchmark", "pages")
QUERIES_WITH_SQL = (
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.exact_copies,
    queries.near_duplicates,
)
JVM_ONLY_QUERIES = (
    queries.benchmark_overlap,
    queries.exact_copies,
    queries.personal_data,
    queries.repeated_chunks,
)
OTHER_QUERIES = (
    queries.language_model_scores,
    queries.licence_labels,
    queries.packed_pieces,
    queries.quality_scores,
)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    tables = {name: read_sample_table(medium_dir, name) for name in TABLES}
    expected = run_sql(queries.load_sql_definition(query), **tables)
    actual = query(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_empty_tables_give_empty_results(spark, small_dir, tmp_path):
    for name in TABLES:
        pq.write_table(
            read_sample_table(small_dir, name).slice(0, 0), tmp_path / f"{name}.parquet"
        )
    all_queries = {*QUERIES_WITH_SQL, *JVM_ONLY_QUERIES, *OTHER_QUERIES}
    with ThreadPoolExecutor(max_workers=5) as pool:
        results = list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), all_queries)
        )
    assert results == [[]] * 10


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_query_plan_has_no_python_operators(
    spark, small_dir, query, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert "FileScan parquet" in plans
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
        if node in plans
    ]
