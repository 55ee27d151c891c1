"""Reaching shared storage from inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from wreckoner.sources import files
from wreckoner.sources.scratch import scratch_path

_ROW_GROUP_BYTES = 8 * 2**20


def resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and the path for an address made by ``files.qualified``."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", address)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe="/:@"))


@dataclass(frozen=True)
class SideTable:
    """A table that every task reads through, a block at a time.

    It stands in for a broadcast where the table has no size bound: no process ever holds more
    than one block of it.
    """

    address: str

    @classmethod
    def store(cls, rows: DataFrame, path: str | None = None) -> SideTable:
        path = path or scratch_path(rows.sparkSession, "side-table")
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        return cls(files.qualify_path(rows.sparkSession, path))

    def blocks(self, n_rows: int) -> Iterator[pa.RecordBatch]:
        """All rows, in blocks of at most ``n_rows`` and at most one row group."""
        system, folder = resolve_filesystem(self.address)
        for entry in system.get_file_info(fs.FileSelector(folder)):
            if entry.base_name.startswith("part-"):
                with pq.ParquetFile(entry.path, filesystem=system) as part:
                    for group in range(part.num_row_groups):
                        yield from part.iter_batches(n_rows, [group], use_threads=False)
