"""Profile a CSV input: column names, inferred types, null counts and value ranges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.functions.sql import text_literal
from wreckoner.sources.csv_files import scan_csv
from wreckoner.sources.csv_tables import InputError

_INT, _BIGINT, _DOUBLE, _BOOLEAN, _DATE, _TIMESTAMP = (1 << bit for bit in range(6))

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
_NUMBER = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Enough decimal places to format any double.
_PLAIN_DECIMAL = "0." + "#" * 340

# Types in order of preference: (bit flag, parsed column used for min/max, SQL display template).
_TYPES = {
    "int": (_INT, "whole", "string({})"),
    "bigint": (_BIGINT, "whole", "string({})"),
    "double": (_DOUBLE, "number", f"format_number({{}} + 0D, '{_PLAIN_DECIMAL}')"),
    "boolean": (_BOOLEAN, "flag", "string({})"),
    "date": (_DATE, "time", "left(string({}), 10)"),
    "timestamp": (_TIMESTAMP, "time", "left(string({}), 19)"),
}

_PARSE_EXPRS = {
    "whole": r"if(text RLIKE r'\A[+-]?[0-9]+\z', try_cast(text AS bigint), NULL)",
    "number": rf"if(text RLIKE r'\A{_NUMBER}\z', try_cast(text AS double), NULL)",
    "flag": "CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "time": rf"if(text RLIKE r'\A{_DAY}({_TIME})?\z', try_cast(text AS timestamp_ntz), NULL)",
}

_BOUND_AGGREGATES = ("min", "max")

_COMPATIBLE_TYPES_SQL = f"""
    CASE
        WHEN whole BETWEEN -2147483648 AND 2147483647 THEN {_INT | _BIGINT | _DOUBLE}
        WHEN whole IS NOT NULL THEN {_BIGINT | _DOUBLE}
        WHEN abs(number) < double('Infinity') THEN {_DOUBLE}
        WHEN flag IS NOT NULL THEN {_BOOLEAN}
        WHEN time IS NOT NULL THEN if(length(text) = 10, {_DATE | _TIMESTAMP}, {_TIMESTAMP})
        WHEN text IS NOT NULL THEN 0
    END"""


def inspect_csv(
    spark: SparkSession, path: str, header: bool = True, infer_types: bool = True
) -> DataFrame:
    """Profile a CSV file or directory in a single full pass, returning one row per column.

    The output has ``position``, ``column_name``, ``inferred_type``, ``n_rows``, ``n_nulls``,
    ``min_value`` and ``max_value``. The type is the first of int, bigint, double, boolean, date
    and timestamp that fits every value, falling back to string. Min and max use that type's
    ordering. Only empty fields are null, so a single ``NA`` makes the column a string. No time
    zone conversion is applied.
    """
    df = scan_csv(spark, path, header, infer_types=False)
    if not df.columns:
        raise InputError(f"{path} holds no record")
    # Pre-aggregate duplicate values to avoid parsing them repeatedly.
    value_counts = _count_values(df)
    parsed_df = value_counts.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _PARSE_EXPRS.items())
    )
    partial_aggs = [
        "sum(count) AS n_rows",
        "sum(count) FILTER (WHERE text IS NULL) AS n_nulls",
        f"bit_and({_COMPATIBLE_TYPES_SQL if infer_types else 0}) AS fits",
        *(
            f"{agg}({name}) AS {agg}_{name}"
            for name in _PARSE_EXPRS
            for agg in _BOUND_AGGREGATES
        ),
    ]
    final_aggs = [
        "sum(n_rows) AS n_rows",
        "sum(n_nulls) AS n_nulls",
        "bit_and(fits) AS fits",
        *(f"{agg}(extreme) AS {agg}_text" for agg in _BOUND_AGGREGATES),
        *(
            f"{agg}({agg}_{name}) AS {agg}_{name}"
            for name in _PARSE_EXPRS
            for agg in _BOUND_AGGREGATES
        ),
    ]
    # String min/max forces a sort-based aggregation, so reduce to the candidate values first.
    candidates = parsed_df.groupBy("place", "extreme").agg(*map(F.expr, partial_aggs))
    column_stats = candidates.groupBy("place").agg(*map(F.expr, final_aggs))

    def type_case_sql(exprs: list[str], default: str) -> str:
        cases = (
            f"WHEN fits & {t[0]} > 0 THEN {sql}"
            for t, sql in zip(_TYPES.values(), exprs)
        )
        return f"CASE {' '.join(cases)} ELSE {default} END"

    def bound_sql(agg: str) -> str:
        exprs = [
            template.format(f"{agg}_{column}")
            for _, column, template in _TYPES.values()
        ]
        return f"{type_case_sql(exprs, f'{agg}_text')} AS {agg}_value"

    columns_df = spark.range(1).select(
        F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    )
    return columns_df.join(column_stats, "place", "left").selectExpr(
        "place + 1 AS position",
        "column_name",
        f"{type_case_sql(list(map(text_literal, _TYPES)), text_literal('string'))} AS inferred_type",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_nulls, 0) AS n_nulls",
        bound_sql("min"),
        bound_sql("max"),
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Return each distinct ``text`` and its ``count`` per Arrow batch and column index (``place``).

    ``extreme`` equals ``text`` for the batch's min and max values, and is null otherwise. A task
    holds only one batch in memory at a time, regardless of the file's cardinality.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, column in enumerate(batch.columns):
                values, counts = column.value_counts().flatten()
                bounds = pa.array([pc.min(values), pc.max(values)], values.type)
                yield pa.RecordBatch.from_pydict(
                    {
                        "place": pa.repeat(pa.scalar(index, pa.int32()), len(values)),
                        "text": values,
                        "count": counts,
                        "extreme": pc.if_else(pc.is_in(values, bounds), values, None),
                    }
                )

    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    return renamed_df.mapInArrow(
        count_per_batch, "place int, text string, count bigint, extreme string"
    )
