"""File utilities for any Hadoop-compatible file system configured in Spark.

These handle paths and marker files. Table data is always read and written by Spark jobs.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

_METADATA_FILE_PATTERN = r"_SUCCESS|_RECEIPT|_temporary|\.spark-staging-.*|\..*\.crc"


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def require_safe_overwrite(spark: SparkSession, path: str, pattern: str) -> None:
    """Raise if ``path`` contains anything but Spark metadata and entries matching ``pattern``.

    Writers call this before overwriting their previous output, so a mistyped path cannot delete
    unrelated data.
    """
    fs, hadoop_path = resolve(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    for index in range(len(statuses)):
        name = statuses[index].getPath().getName()
        if not re.fullmatch(rf"{pattern}|{_METADATA_FILE_PATTERN}", name):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of an earlier output"
            )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths that match ``pattern``."""
    fs, hadoop_path = resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        statuses[index].getPath().toString() for index in range(len(statuses))
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 file, or None if the file is empty."""
    fs, hadoop_path = resolve(spark, path)
    stream_reader = getattr(spark._jvm, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(
        getattr(spark._jvm, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        return reader.readLine()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating any missing parent directories."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    write_bytes(spark, path, f"{line}\n".encode())
