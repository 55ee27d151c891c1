"""Parse and validate delivered CSV extracts with varying headers and malformed lines.

These functions operate on a *lines* table: ``file_id``, ``feed``, ``line_no`` and ``line_text``.
A file is identified by ``file_id`` and ``feed``, and its first line is its header. Each line is
validated independently against that header, so a file never has to be processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.functions import csv_fields
from wreckoner.functions.sql import string_array_sql
from wreckoner.operators.skew import lookup_join
from wreckoner.schema import TABLES
from wreckoner.sources import files
from wreckoner.sources.scratch import materialize

FILE_KEY = ["file_id", "feed"]


def read_extract_lines(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """The lines kept in a folder of Parquet tables as ``extract_lines.parquet``, or one feed's."""
    lines = spark.read.parquet(files.join(data_dir, "extract_lines.parquet"))
    return lines if feed is None else lines.where(F.col("feed") == feed)


def column_names_by_feed_sql(columns: dict[str, list[str]]) -> str:
    """Build SQL that maps a row's feed to its column names. Unlisted feeds get only crash_id."""
    cases = " ".join(
        f"WHEN '{feed}' THEN {string_array_sql(names)}"
        for feed, names in columns.items()
    )
    return f"CASE feed {cases} ELSE array('crash_id') END"


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header, missing required columns and validation result.

    A file is ``accepted`` if no required column is ``missing`` and its column names are unique.
    """
    required_sql = column_names_by_feed_sql(
        {table.feed: sorted(table.required) for table in TABLES}
    )
    return (
        lines.groupBy(*FILE_KEY)
        .agg(
            F.expr("min_by(line_text, line_no) AS header"),
            F.expr("min(line_no) AS header_line_no"),
            F.expr("count(*) - 1 AS n_lines"),
        )
        .withColumn("names", csv_fields.parse_header(F.col("header")))
        .selectExpr(
            "*",
            "size(names) AS n_columns",
            f"array_join(array_except({required_sql}, names), ',') AS missing",
        )
        .selectExpr(
            "*", "missing = '' AND size(array_distinct(names)) = n_columns AS accepted"
        )
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join data lines to their headers, adding the parsed ``fields`` and a rejection ``reason``.

    The reason is null for valid lines. ``headers`` is read twice, so it should be materialized.
    """
    line_text = F.col("line_text")
    reason = (
        F.when(~F.col("accepted"), "bad_header")
        .when(csv_fields.is_blank(line_text), "blank")
        .when(line_text == F.col("header"), "repeated_header")
        .when(F.col("fields").isNull(), "bad_quotes")
        .when(F.size("fields") != F.col("n_columns"), "field_count")
    )
    header_bytes = "3 * octet_length(header) + 32 * n_columns + 512"
    return (
        lookup_join(lines, headers, FILE_KEY, header_bytes)
        .where("line_no > header_line_no")
        .withColumn("fields", csv_fields.split_record(line_text))
        .withColumn("reason", reason)
    )


def raw_fields(lines: DataFrame, n_columns: int = 6) -> DataFrame:
    """Return the first ``n_columns`` fields of each non-blank line as positional string columns.

    Headers are treated as ordinary lines. All fields are null for a line with malformed quoting.
    """
    without_bom = F.regexp_replace("line_text", rf"\A{csv_fields.BYTE_ORDER_MARK}", "")
    return (
        lines.withColumn("line_text", without_bom)
        .where(~csv_fields.is_blank(F.col("line_text")))
        .withColumn("fields", csv_fields.split_record(F.col("line_text")))
        .selectExpr(
            "file_id",
            "line_no",
            "array_size(fields) AS n_fields",
            *(
                f"nullif(get(fields, {index}), '') AS c{index}"
                for index in range(n_columns)
            ),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each accepted file from all its valid lines.

    The candidates are int, bigint, double, timestamp and string. Each value maps to a bitmask of
    compatible types, and the masks are combined per column with a bitwise AND.
    """
    type_mask_sql = f"""
        CASE
            WHEN value = '' THEN NULL
            WHEN value RLIKE r'{csv_fields.INTEGER_PATTERN}' THEN
                CASE try_cast(value AS bigint) BETWEEN -2147483648 AND 2147483647
                    WHEN true THEN 1 + 2 + 4
                    WHEN false THEN 2 + 4
                    ELSE 4
                END
            WHEN value RLIKE r'{csv_fields.DECIMAL_PATTERN}' THEN 4
            WHEN value RLIKE r'{csv_fields.TIMESTAMP_PATTERN}'
                AND try_cast(value AS timestamp_ntz) IS NOT NULL THEN 8
            ELSE 0
        END"""
    narrowest_type_sql = """
        CASE
            WHEN fits & 1 > 0 THEN 'int'
            WHEN fits & 2 > 0 THEN 'bigint'
            WHEN fits & 4 > 0 THEN 'double'
            WHEN fits & 8 > 0 THEN 'timestamp'
            ELSE 'string'
        END"""

    headers = materialize(check_headers(lines).where("accepted"))
    values = validate_lines(lines, headers).selectExpr(
        *FILE_KEY, "posexplode(if(reason IS NULL, fields, NULL)) AS (index, value)"
    )
    column_stats = values.groupBy(*FILE_KEY, "index").agg(
        F.expr(f"bit_and({type_mask_sql}) AS fits"),
        F.expr("count_if(value <> '') AS n_values"),
        F.expr("count_if(value = '') AS n_nulls"),
    )
    columns_df = headers.selectExpr(
        *FILE_KEY, "posexplode(names) AS (index, column_name)"
    )
    return columns_df.join(column_stats, [*FILE_KEY, "index"], "left").selectExpr(
        *FILE_KEY,
        "index + 1 AS position",
        "column_name",
        f"{narrowest_type_sql} AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_nulls, 0) AS n_nulls",
    )
