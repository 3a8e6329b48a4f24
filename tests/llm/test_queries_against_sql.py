"""Compare the corpus queries with their reference SQL on the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from quayside.llm import queries, queries_sql
from tests.compare import assert_rows_equal

EQUIVALENT_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.license_labels: queries_sql.LICENSE_PHRASES,
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.secret_spans: queries_sql.KNOWN_SECRET_COUNTS,
}


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, queries.read_table(spark, data_dir, name).toArrow())
    expected = connection.sql(EQUIVALENT_SQL[query])
    assert_rows_equal(
        query(spark, data_dir).select(expected.columns), expected.fetchall()
    )
