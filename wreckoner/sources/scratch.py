"""Shared scratch storage for intermediate tables.

Tables are written under the shared directory configured in ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wreckoner.session import session_settings
from wreckoner.sources import files

_SCOPE_SETTING = "spark.wreckoner.scratchScope"


def application_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory used for the lifetime of this Spark application."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return files.join(checkpoint_dir, f"wreckoner-{sc.applicationId}")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wreckoner-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in shared scratch storage."""
    scratch_dir = spark.conf.get(_SCOPE_SETTING, None) or application_folder(spark)
    return files.join(scratch_dir, f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory in shared scratch storage and delete it on exit."""
    path = scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write all scratch tables created in this context to one temporary directory.

    Results may read from those tables, so write or collect them before the context exits. Outside
    a scope, scratch tables are retained in one directory per Spark application.
    """
    with temporary_folder(spark, "job") as path, session_settings(
        spark, {_SCOPE_SETTING: path}
    ):
        yield


def materialize(
    df: DataFrame, scratch_dir: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once into a Parquet table and return a scan of it.

    This truncates the lineage like a checkpoint, and also enables column pruning and gives the
    optimizer accurate size statistics. The table is written under ``scratch_dir`` if given.
    """
    spark = df.sparkSession
    path = (
        files.join(scratch_dir, uuid.uuid4().hex)
        if scratch_dir
        else scratch_path(spark, "table")
    )
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
