"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators.skew import HOT_KEY_ROWS_SETTING
from wreckoner.schema import TABLES, Table
from wreckoner.sources.catalog import Catalog

EXTRACT_LINES_DDL = "file_id bigint, feed string, line_no bigint, line_text string"
DEFAULT_RECEIVED_TS = datetime(2022, 6, 1)

# Force cluster-scale plans on small inputs: hot-key handling, shuffle joins, multiple partitions.
CLUSTER_PLAN_CONF = {
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def make_row_dicts(
    columns: str, rows: Iterable[tuple], **defaults: object
) -> list[dict]:
    """Convert tuples to dicts keyed by space-separated ``columns``, merged over ``defaults``."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_crash_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow crash table. ``received_ts`` has a default; other omitted columns are null."""
    return create_arrow_table(
        table.ddl, [{"received_ts": DEFAULT_RECEIVED_TS, **row} for row in rows]
    )


def create_crash_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_crash_table(table, rows), table.ddl)


def create_catalog(spark: SparkSession, feeds: Mapping[str, list[Mapping]]) -> Catalog:
    """Build a catalog from the given rows per feed. Tables for omitted feeds are empty."""
    return Catalog(
        lambda table: create_crash_df(spark, table, feeds.get(table.feed, []))
    )


def write_parquet_tables(
    output_dir: Path, feeds: Mapping[str, list[Mapping]], lines: Iterable = ()
) -> str:
    """Write the feeds and extract lines as Parquet tables and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        arrow_table = create_crash_table(table, feeds.get(table.feed, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    pq.write_table(
        create_arrow_table(EXTRACT_LINES_DDL, lines),
        output_dir / "extract_lines.parquet",
    )
    return str(output_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as conn:
        for name in [table.name for table in TABLES] + ["extract_lines"]:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value in sorted(row, key=lambda v: type(v) is float)
        ]

    return sorted((tuple(row) for row in rows), key=lambda row: repr(sort_key(row)))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], rel: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with relative tolerance ``rel``."""
    actual_rows = _sort_rows(collect_rows(result))
    expected_rows = _sort_rows(expected)

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
        return a == b

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_rows(expected))


def inject_read_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails with the message 'stopped' as soon as a job reads any row."""
    return df.repartition(2).where(
        "assert_true(spark_partition_id() < 0, 'stopped') IS NULL"
    )
