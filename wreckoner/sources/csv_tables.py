"""Read a table's CSV files, matching columns by header name.

Spark maps columns by position within a single read, so each distinct header is read separately.
Records are always parsed by Spark's CSV reader, with the same format options for every file.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wreckoner.operators.frames import union_by_name
from wreckoner.sources import files
from wreckoner.sources.csv_files import QUOTING

# An input with more distinct headers than this is unlikely to be a single table and is rejected.
MAX_HEADERS = 1000


class InputError(ValueError):
    """An input is missing or does not have the structure the job expects."""


class MissingColumnError(InputError):
    """A required column is missing. The message is meant to be prefixed with the table name."""


@dataclass(frozen=True)
class CsvFormat:
    """CSV read options. The defaults are the most permissive; disabling either speeds up reads.

    multiline
        Allow quoted fields to span lines. Record boundaries can then only be found by reading
        from the start, so each file is one task. Disable to make large files splittable.
    mixed_headers
        Allow column order to vary between files. An extra Spark job first reads each file's header.
        If disabled, one file's header is used for all files, and the read fails on a mismatch.
    """

    multiline: bool = True
    mixed_headers: bool = True


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    required: Sequence[str] = (),
    fill_value: str | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob as string columns with lowercase names.

    Every file must have the ``required`` columns. Columns that are missing from a file but
    present in others are filled with ``fill_value``.
    """
    try:
        if not csv_format.mixed_headers:
            df = _reader(spark, csv_format).csv(path, enforceSchema=False)
            return df.toDF(*_column_names(df.columns, path, required))
        headers = _read_headers(spark, path, required)
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getCondition()}") from error

    samples = headers.groupBy("header").agg(F.min("file").alias("file"))
    samples = samples.orderBy("file").limit(MAX_HEADERS + 1).collect()
    if not samples:
        raise InputError(f"{path} holds no file with a header")
    if len(samples) > MAX_HEADERS:
        raise InputError(
            f"{path} holds files with more than {MAX_HEADERS} different headers"
        )
    schemas = {
        header: _schema_from_header(header, unquote(file), required)
        for header, file in samples
    }
    if len(schemas) == 1:
        return _reader(spark, csv_format, *schemas).csv(path, *schemas.values())

    # Collect file paths only when headers differ. Spark's planner already holds them on the driver.
    files_by_header = dict(
        headers.groupBy("header").agg(F.collect_list("file")).collect()
    )
    columns = dict.fromkeys(
        name for schema in schemas.values() for name in schema.names
    )

    def read_group(header: str, schema: StructType) -> DataFrame:
        paths = [files.escape_glob(unquote(file)) for file in files_by_header[header]]
        fill_columns = {
            n: F.lit(fill_value).cast("string")
            for n in columns
            if n not in schema.names
        }
        return (
            _reader(spark, csv_format, header)
            .csv(paths, schema)
            .withColumns(fill_columns)
        )

    return union_by_name(read_group(*group) for group in schemas.items())


def require_columns(names: Sequence[str], required: Sequence[str], file: str) -> None:
    missing = [name for name in required if name not in names]
    if missing:
        raise MissingColumnError(
            f"lacks the required column {', '.join(missing)} in {file}"
        )


def _reader(
    spark: SparkSession, csv_format: CsvFormat, header: str = ""
) -> DataFrameReader:
    reader = spark.read.options(**QUOTING, header=True, multiLine=csv_format.multiline)
    # Set CRLF explicitly: auto-detection would also normalize it to LF inside quoted fields.
    return (
        reader.option("lineSep", "\r\n")
        if csv_format.multiline and header.endswith("\r")
        else reader
    )


def _read_headers(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Return each ``file`` with its first line as ``header``, or null if it cannot be a header.

    Lines without the first required column name are aggregated to one row per file during the scan.
    A header that ends in CRLF keeps its carriage return.
    """
    line = F.col("value")
    is_candidate = F.lower(line).contains(next(iter(required), ""))
    lines = spark.read.text(path, lineSep="\n").where("_metadata.file_block_start = 0")
    numbered_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.when(is_candidate, F.regexp_extract(line, r"\A[^\r]*(\r\z)?", 0)).alias(
            "header"
        ),
        F.monotonically_increasing_id().alias("serial"),
    )
    candidates = numbered_lines.groupBy("file", "header").agg(
        F.min("serial").alias("serial")
    )
    return candidates.groupBy("file").agg(F.min_by("header", "serial").alias("header"))


def _schema_from_header(
    header: str | None, file: str, required: Sequence[str]
) -> StructType:
    if header is None:
        raise MissingColumnError(
            f"lacks the required column {required[0]} in {file}, "
            "which does not start with a header that names it"
        )
    fields = next(csv.reader([header], skipinitialspace=True))
    return StructType(
        [StructField(n, StringType()) for n in _column_names(fields, file, required)]
    )


def _column_names(
    fields: list[str], file: str, required: Sequence[str]
) -> tuple[str, ...]:
    if not "".join(fields).strip():
        raise InputError(f"{file} does not start with a header")
    names = tuple(
        field.strip().lower() or f"_c{index}" for index, field in enumerate(fields)
    )
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InputError(f"{file} names the column {duplicates[0]} more than once")
    require_columns(names, required, file)
    return names
