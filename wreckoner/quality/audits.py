"""Data quality checks for input issues that silently affect report results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.fields import MAX_AGE
from wreckoner.functions.sql import quoted
from wreckoner.functions.text import matches
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import (
    HotKeys,
    aggregate_in_one_shuffle,
    with_group_aggregates,
)
from wreckoner.schema import DAMAGES, PERSON_KEY, TABLES, UNIT_KEY, UNITS, Table
from wreckoner.session import run_concurrently
from wreckoner.sources.catalog import Catalog


def audit_duplicates(
    tables: Catalog, table_defs: Sequence[Table] = TABLES
) -> DataFrame:
    """Count rows, distinct rows, distinct contents, keys and conflicting keys per table.

    A row's content is every column except ``received_ts``, and a key conflicts if it has multiple
    contents. The two key counts exclude keys containing a null, and are null for unkeyed tables.
    """
    spark = tables[table_defs[0]].sparkSession
    return union_by_name(
        run_concurrently(
            spark, lambda table: _count_duplicates(table, tables[table]), table_defs
        )
    )


def _count_duplicates(table: Table, df: DataFrame) -> DataFrame:
    # Use a struct so the content is copied and hashed as a block instead of column by column.
    content = F.struct(
        *(quoted(name) for name in df.columns if name.lower() != "received_ts")
    )
    key_cols = list(table.key) or ["crash_id"]
    count_cols = ["n_rows", "n_distinct_rows", "n_distinct_contents"]

    def count_per_key(subset_df: DataFrame) -> DataFrame:
        per_content_df = subset_df.groupBy(*key_cols, content).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT received_ts) AS n_distinct_rows"),
            F.expr("1 AS n_distinct_contents"),
        )
        return per_content_df.groupBy(*key_cols).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_cols)
        )

    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    has_key = bool(table.key)
    return aggregate_in_one_shuffle(
        df, HotKeys.find(df, key_cols), count_per_key
    ).selectExpr(
        f"'{table.name}' AS source",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
        f"if({has_key}, count_if({key_not_null}), NULL) AS n_keys",
        f"if({has_key}, count_if({key_not_null} AND n_distinct_contents > 1), NULL) n_conflicting_keys",
    )


def orphan_rows(tables: Catalog) -> DataFrame:
    """Return keys in the other five tables with no matching unit, with a reason and row count.

    The reason is the first that applies of ``null_crash``, ``no_crash`` and ``no_unit``. Damage
    records have no unit number, so only their ``crash_id`` is checked.
    """
    child_tables = [table for table in TABLES if table is not UNITS]

    def select_keys(table: Table) -> DataFrame:
        unit_expr = "int(NULL) AS unit_nbr" if table is DAMAGES else "unit_nbr"
        return tables[table].selectExpr(
            f"'{table.name}' AS source", "crash_id", unit_expr
        )

    keys_df = union_by_name(select_keys(table) for table in TABLES)
    per_unit_df = keys_df.groupBy(*UNIT_KEY).agg(
        *(
            F.expr(f"count_if(source = '{table.name}') AS {table.name}")
            for table in TABLES
        )
    )
    per_unit_df = with_group_aggregates(
        per_unit_df,
        HotKeys.find(keys_df, ["crash_id"]),
        units_in_crash=F.sum(UNITS.name),
    )
    reason_expr = f"""
        CASE
            WHEN crash_id IS NULL THEN 'null_crash'
            WHEN units_in_crash = 0 THEN 'no_crash'
            WHEN unit_nbr IS NULL OR {UNITS.name} = 0 THEN 'no_unit'
        END"""
    return (
        per_unit_df.withColumn("reason", F.expr(reason_expr))
        .where("reason IS NOT NULL")
        .unpivot(
            [*UNIT_KEY, "reason"],
            [table.name for table in child_tables],
            "source",
            "n_rows",
        )
        .where(f"n_rows > 0 AND NOT (source = '{DAMAGES.name}' AND reason = 'no_unit')")
        .select("source", *UNIT_KEY, "reason", "n_rows")
    )


def person_rules() -> dict[str, Column]:
    """Return the person validation rules as a mapping of rule name to violation condition."""
    expected_deaths = F.when(P.is_killed(), 1).otherwise(0)
    return {
        "missing_key": F.expr(" OR ".join(f"{name} IS NULL" for name in PERSON_KEY)),
        "death_count": ~F.col("death_cnt").eqNullSafe(expected_deaths),
        "age_range": ~F.col("prsn_age").between(0, MAX_AGE),
        "zip_format": P.is_known("drvr_zip")
        & ~matches("drvr_zip", "[0-9]{5}(-[0-9]{4})?"),
        "license_conflict": P.has_license_type()
        & (F.col("drvr_lic_cls_id") == "UNLICENSED"),
    }


def rule_violations(
    df: DataFrame, key_cols: list[str], rules: dict[str, Column]
) -> DataFrame:
    """Count violating rows per key and rule."""
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    violations_df = df.select(*key_cols, F.explode(violated_rules).alias("rule")).where(
        "rule IS NOT NULL"
    )
    return violations_df.groupBy(*key_cols, "rule").agg(F.count("*").alias("n_rows"))
