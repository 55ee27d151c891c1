"""Run this package's Python functions on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckoner.llm.words import SLICE_BYTES, text_slices
from wreckoner.sources.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Value = TypeVar("Value")

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, object]

# Lower Spark's 64 MB default, as the executor and its Python worker hold several copies of a batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

# Per-worker caches: values reusable from the previous task, and values used by the current task.
_PREVIOUS_TASK_CACHE: dict[tuple, object] = {}
_CURRENT_TASK_CACHE: dict[tuple, object] = {}


def as_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, converting invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def as_long_id(column: str = "doc_id") -> Column:
    return F.col(column).cast("long").alias(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return a DataFrame with ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    run.__name__ = func.__name__
    return df.mapInArrow(run, schema)


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of the text column.

    Only the text is sent to Python, so other columns can have any type and can still be pruned.
    """
    _prepare_session(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = map(func, _rebatch_texts(batches, slice_bytes))
        yield from (
            _to_record_batch(columns, arrow_schema).to_struct_array()
            for columns in results
        )
        _release_memory()

    run.__name__ = func.__name__
    # Wrap the UDF in a generator so a filter on the new columns cannot make Spark evaluate it twice.
    result_columns = F.inline(F.array(F.arrow_udf(run, schema)(as_valid_utf8())))
    return docs.drop(*arrow_schema.names).select("*", result_columns)


def sum_partition_arrays(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size``-element arrays that ``aggregate_partition`` returns for each partition.

    Spark sums them element-wise, so the driver collects one array regardless of the task count.
    """

    def emit_nonzero_entries(batches: Batches) -> Iterator[Columns]:
        values = aggregate_partition(batches).ravel()
        indices = np.flatnonzero(values)
        yield {"cell": indices, "value": values[indices]}

    entries_df = map_batches(df, emit_nonzero_entries, "cell int, value double")
    sums = entries_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None and len(buffer):
        yield buffer


def get_or_build_cached(build: Callable[[str], Value], source: str) -> Value:
    """Return ``build(source)``, cached in the worker for as long as consecutive tasks use it."""
    key = build, source
    if key not in _CURRENT_TASK_CACHE:
        _CURRENT_TASK_CACHE[key] = (
            _PREVIOUS_TASK_CACHE[key] if key in _PREVIOUS_TASK_CACHE else build(source)
        )
    return _CURRENT_TASK_CACHE[key]


def _rebatch_texts(batches: Iterator[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Rebatch texts into slices that are as large as ``max_bytes`` allows."""
    remainder = None
    for texts in batches:
        texts = texts if remainder is None else pa.concat_arrays([remainder, texts])
        *full_slices, last_slice = list(text_slices(texts, max_bytes)) or [slice(0)]
        yield from (texts[row_slice] for row_slice in full_slices)
        remainder = texts[last_slice]
    if remainder:
        yield remainder


def _release_memory() -> None:
    """Evict unused cache entries and return free memory to the OS, as the worker is reused."""
    _PREVIOUS_TASK_CACHE.clear()
    _PREVIOUS_TASK_CACHE.update(_CURRENT_TASK_CACHE)
    _CURRENT_TASK_CACHE.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks, preserving an explicitly set batch size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    ship_library(spark)
