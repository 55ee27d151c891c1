"""CSV sources and sinks that preserve special characters and whitespace.

Quotes are escaped by doubling, backslashes are literal, surrounding whitespace is preserved, and
quoted fields may span lines. An empty field is null; ``NA`` is an ordinary string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wreckoner.sources import files

QUOTING = {"quote": '"', "escape": '"'}
_WRITE_OPTIONS = {
    **QUOTING,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# A Unicode noncharacter. Using it as nullValue stops Spark from reading "" as null.
_NULL_SENTINEL = chr(0xFFFF)


def scan_csv(
    spark: SparkSession, path: str, header: bool = True, infer_types: bool = True
) -> DataFrame:
    """Read a CSV input with an unknown schema for exploration.

    Without a header the columns are ``_c0``, ``_c1`` and so on. Schema inference takes an extra
    pass and parses ZIP codes as numbers, so jobs load known tables through the catalog instead.
    The read fails if headers differ between files, since their columns would be misaligned.
    """
    reader = spark.read.options(**QUOTING, multiLine=True, enforceSchema=False)
    return reader.csv(path, header=header, inferSchema=infer_types)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` to a CSV directory, overwriting any previous export.

    Fails if the path contains anything else, so a misconfigured path cannot wipe unrelated data.
    """
    files.require_safe_overwrite(df.sparkSession, path, r"part-.*\.csv.*")
    df.write.options(**_WRITE_OPTIONS, header=header).csv(path, mode="overwrite")


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read :func:`write_csv` output. Empty strings become null unless ``keep_empty_text`` is set."""
    reader = spark.read.options(
        **QUOTING, header=True, multiLine=True, enforceSchema=False
    )
    return reader.csv(
        path,
        schema,
        mode="FAILFAST",
        nullValue=_NULL_SENTINEL if keep_empty_text else "",
    )


def write_count(count_df: DataFrame, path: str) -> None:
    """Write a one-row, one-column DataFrame as the single line ``count,<number>``."""
    write_csv(count_df.toDF("n").selectExpr("'count'", "n"), path, header=False)


def read_count(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_count` output as a single column ``n``."""
    return spark.read.csv(path, "caption string, n bigint", mode="FAILFAST").select("n")
