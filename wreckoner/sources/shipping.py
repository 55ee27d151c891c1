"""Distribute the library's Python code to Spark executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from wreckoner.sources import files
from wreckoner.sources.scratch import application_folder

_SHIPPING_LOCK = Lock()
_SHIPPED_TO = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library as a zip once per SparkContext, so executors do not need it installed."""
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_TO:
            return
        package = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = files.join(application_folder(spark), "wreckoner-code.zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _SHIPPED_TO.add(spark.sparkContext)
