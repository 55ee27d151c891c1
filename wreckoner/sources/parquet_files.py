"""Write results as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wreckoner.sources import files


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a scan of the written data.

    Raises if the path contains unrelated files, so a mistyped setting cannot delete other data.
    """
    spark = df.sparkSession
    files.require_safe_overwrite(spark, path, r"part-.*\.parquet")
    df.write.parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))
