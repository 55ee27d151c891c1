"""Tests that queries expressible in SQL match their reference statements run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_rows, collect_rows
from wreckoner.llm import queries
from wreckoner.statements import load_statement


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(conn.sql(load_statement(query.__name__)))
    actual = query(spark, str(data_dir)).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_rows(expected))
