"""Column-level profiling of the input tables.

Both profiles unpivot the columns and count value frequencies. Each column is read once, and there
is one shuffle per data type regardless of the number of tables and columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.predicates import PLACEHOLDERS
from wreckoner.functions.sql import quoted, string_array_sql
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.ranking import top
from wreckoner.schema import ENDORSEMENTS, PERSONS, RESTRICTIONS, TABLES, UNITS, Table
from wreckoner.sources.catalog import Catalog

CODED_TABLES = (PERSONS, UNITS, RESTRICTIONS, ENDORSEMENTS)


class _Column(NamedTuple):
    table: Table
    name: str
    kind: str


def column_profile(catalog: Catalog, tables: Iterable[Table] = TABLES) -> DataFrame:
    """Compute row, non-null, placeholder and exact distinct counts and max text length per column.

    Null counts as one distinct value. Columns of an empty table are reported with zero counts.
    """
    columns = _list_columns(catalog, tables)

    def get_value_counts(dtype: str) -> DataFrame:
        text_expr = "value" if dtype == "string" else "string(NULL)"
        counts_df = _count_values(catalog, columns, dtype)
        return counts_df.selectExpr(
            "id", "n", "value IS NOT NULL AS filled", f"{text_expr} AS text"
        )

    values_df = union_by_name(
        get_value_counts(dtype) for dtype in sorted({column.kind for column in columns})
    )
    stats_df = values_df.groupBy("id").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(filled, n, 0)) AS n_filled"),
        F.sum(F.when(F.col("text").isin(*PLACEHOLDERS), F.col("n"))).alias(
            "n_placeholders"
        ),
        F.expr("count(*) AS n_distinct"),
        F.expr("max(char_length(text)) AS max_length"),
    )
    count_cols = ["n_rows", "n_filled", "n_placeholders", "n_distinct"]
    column_ids_df = values_df.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(columns) - 1})) AS id"
    )
    profile_df = column_ids_df.join(stats_df, "id", "left").fillna(0, count_cols)
    return profile_df.selectExpr(
        *_column_name_exprs(columns), *count_cols, "max_length"
    )


def top_labels(
    catalog: Catalog, tables: Iterable[Table] = CODED_TABLES, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values per categorical column, with their share of rows."""
    columns = [
        c
        for c in _list_columns(catalog, tables)
        if c.name.lower().endswith(("_id", "_fl"))
    ]
    counts_df = _count_values(catalog, columns, "string")
    totals_df = counts_df.groupBy("id").agg(F.sum("n").alias("table_rows"))
    top_k_df = top(counts_df, "value", "n", k, by=["id"]).join(
        F.broadcast(totals_df), "id"
    )
    return top_k_df.selectExpr(
        *_column_name_exprs(columns),
        "position",
        "value AS label",
        "n AS n_rows",
        "n / table_rows AS share",
    )


def _list_columns(catalog: Catalog, tables: Iterable[Table]) -> list[_Column]:
    return [
        _Column(table, *column) for table in tables for column in catalog[table].dtypes
    ]


def _count_values(catalog: Catalog, columns: list[_Column], dtype: str) -> DataFrame:
    """Count rows (``n``) per column index (``id``) and ``value`` for columns of type ``dtype``."""
    stack_args_by_table: dict[Table, list[str]] = {}
    for index, column in enumerate(columns):
        if column.kind == dtype:
            stack_args_by_table.setdefault(column.table, []).append(
                f"{index}, {quoted(column.name)}"
            )
    values_df = union_by_name(
        catalog[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, value)"
        )
        for table, stack_args in stack_args_by_table.items()
    )
    return values_df.groupBy("id", "value").agg(F.count("*").alias("n"))


def _column_name_exprs(columns: list[_Column]) -> list[str]:
    return [
        f"{string_array_sql(column.table.name for column in columns)}[id] AS source",
        f"{string_array_sql(column.name.lower() for column in columns)}[id] AS column_name",
    ]
