"""Check corpus queries against the results of their equivalent SQL statements in DuckDB."""

import duckdb
import pytest

from lawledger.llm.queries import exact_matches, near_duplicates, ranked_documents
from lawledger.statements import read_duckdb_statement
from tests.support import assert_rows_equal


@pytest.mark.parametrize("query", [exact_matches, near_duplicates, ranked_documents])
def test_query_matches_duckdb_statement(spark, archive, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{archive}/{table}.parquet'"
            )
        cursor = conn.execute(read_duckdb_statement(query))
        expected_columns = [column[0] for column in cursor.description]
        expected_rows = cursor.fetchall()
    actual_df = query(spark, archive)
    assert actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)
