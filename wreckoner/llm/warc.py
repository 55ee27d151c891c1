"""Indexed WARC archives that support reading only selected records.

The index is a table with each record's file, offset, length, URL and digest. A selection is any
filter or join on that table. Selected rows are sorted by file and offset, and nearby records are
coalesced into one range read.

Each task attempt writes uniquely named archive files, and only the index rows of the attempt that
Spark commits are kept. A lost executor can therefore leave an orphaned file, but never a missing
or duplicate record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.llm.arrays import find_runs
from wreckoner.llm.storage import resolve_filesystem
from wreckoner.llm.tasks import Batches, Columns, as_long_id, map_batches, as_valid_utf8
from wreckoner.llm.warc_records import Record, scan_members, normalize_url
from wreckoner.llm.words import text_slices
from wreckoner.operators.skew import lookup_join
from wreckoner.sources import files
from wreckoner.sources.scratch import materialize, temporary_folder

_PAGE_DDL = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
_INDEX_DDL = f"{_PAGE_DDL}, file string, offset long, length long"
_RECORDS_DDL = f"{_PAGE_DDL}, payload binary"

# Reading through a gap up to this size is cheaper than issuing a separate request.
MAX_GAP_BYTES = 2**18
MAX_READ_BYTES = 2**22

# Pages can decompress to many times their stored size, so batches are also capped by payload bytes.
_MAX_BATCH_ROWS = 4096
_MAX_BATCH_PAYLOAD_BYTES = 2**21


@dataclass(frozen=True)
class WebArchive:
    """The ``.warc.gz`` files in the folder ``records_path``, and their index at ``index_path``."""

    spark: SparkSession
    records_path: str
    index_path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> WebArchive:
        """Return the archive rooted at ``path``, using the layout that ``write`` creates."""
        return cls(spark, files.join(path, "records"), files.join(path, "index"))

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
        file_bytes: int = 2**30,
        gzip_level: int = 4,
    ) -> WebArchive:
        """Write one record per (``page_id``, ``url``, ``html``) row to a new archive at ``path``.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of
        at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is stored as a
        response and the others as revisits of it. Duplicate rows produce duplicate records. A page
        with a null ID can be a revisit, but never the target of one.
        """
        archive = cls.at(pages.sparkSession, path)
        folder = files.qualify_path(archive.spark, archive.records_path)
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_records(batches: Batches) -> Iterator[Columns]:
            rows = (
                row
                for batch in batches
                for chunk in text_slices(batch["payload"])
                for row in batch[chunk].to_pylist()
            )
            for first in rows:
                entries = _write_file(
                    chain([first], rows), folder, date, file_bytes, gzip_level
                )
                yield from _iter_batches(entries)

        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        hashed = pages.select(
            as_long_id("page_id"), as_valid_utf8("url"), payload.alias("payload")
        )
        hashed = hashed.withColumn("payload_digest", F.sha2("payload", 256))
        with temporary_folder(archive.spark, "warc") as temp_dir:
            candidates = hashed.where(F.length("payload") >= min_revisit_bytes)
            digest_stats = candidates.groupBy("payload_digest").agg(
                F.min("page_id").alias("first_id"), F.count("*").alias("n_pages")
            )
            duplicates = materialize(
                digest_stats.where("n_pages > 1").drop("n_pages"), temp_dir
            )
            joined = lookup_join(hashed, duplicates, ["payload_digest"], "128", "left")
            records = joined.withColumn("refers_to", F.nullif("first_id", "page_id"))
            files.make_folder(archive.spark, folder)
            map_batches(records, write_records, _INDEX_DDL).write.parquet(
                archive.index_path
            )
        return archive

    def build_index(self) -> WebArchive:
        """Index the responses and revisits in files that have no index, with one task per file."""
        folder = files.qualify_path(self.spark, self.records_path)

        def index_files(batches: Batches) -> Iterator[Columns]:
            for name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                yield from _iter_batches(_index_file(folder, name))

        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        paths = reader.load(files.escape_glob(folder))
        file_names = paths.selectExpr("substring_index(path, '/', -1) AS file")
        map_batches(file_names, index_files, _INDEX_DDL).write.parquet(self.index_path)
        return self

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_DDL).parquet(
            files.escape_glob(self.index_path)
        )

    def read(self, selection: DataFrame | None = None) -> DataFrame:
        """Fetch and parse the records for the selected index rows, or all records by default.

        Every column is read from the archive itself. A revisit has a null ``payload``, and
        ``refers_to`` holds the page ID of its response. A corrupt record fails the job.
        """
        folder = files.qualify_path(self.spark, self.records_path)

        def fetch_records(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                file_ids = batch["file"].dictionary_encode().indices.to_numpy()
                for start, count in zip(*find_runs(file_ids)):
                    yield from _iter_batches(
                        _read_file(folder, batch[start : start + count])
                    )

        selection = self.index() if selection is None else selection
        # Spark would otherwise size partitions by the small index rows, not the records they index.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        locations = (
            selection.select("file", "offset", "length")
            .repartitionByRange(n_partitions, "file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        return map_batches(locations, fetch_records, _RECORDS_DDL)


def coalesce_ranges(
    offsets: np.ndarray,
    lengths: np.ndarray,
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[slice]:
    """Group records, sorted by offset, into slices that are each fetched in one range read."""
    starts = offsets.tolist()
    ends = (offsets + lengths).tolist()
    run_start = 0
    for i in range(1, len(starts)):
        if starts[i] - ends[i - 1] > max_gap or ends[i] - starts[run_start] > max_read:
            yield slice(run_start, i)
            run_start = i
    if starts:
        yield slice(run_start, len(starts))


def _write_file(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int, gzip_level: int
) -> Iterator[dict]:
    """Write pages to a new file until it reaches ``file_bytes``, and yield their index entries."""
    name = f"{uuid.uuid4().hex}.warc.gz"
    fs, path = resolve_filesystem(files.join(folder, name))
    with fs.open_output_stream(path, compression=None, buffer_size=2**20) as stream:
        offset = stream.write(Record.info(name, date).pack(gzip_level))
        for page in pages:
            record = Record.of_page(page, date)
            length = stream.write(record.pack(gzip_level))
            yield {
                "page_id": page["page_id"],
                "url": normalize_url(page["url"]),
                "record_type": record.fields["WARC-Type"],
                "refers_to": page["refers_to"],
                "payload_bytes": len(page["payload"]),
                "payload_digest": page["payload_digest"],
                "file": name,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= file_bytes:
                return


def _index_file(folder: str, name: str) -> Iterator[dict]:
    fs, path = resolve_filesystem(files.join(folder, name))
    with fs.open_input_stream(
        path, compression=None, buffer_size=MAX_READ_BYTES
    ) as stream:
        for offset, length, record in scan_members(stream):
            if page := record.to_page():
                yield page | {
                    "payload": None,
                    "file": name,
                    "offset": offset,
                    "length": length,
                }


def _read_file(folder: str, locations: pa.RecordBatch) -> Iterator[dict]:
    fs, path = resolve_filesystem(files.join(folder, locations["file"][0].as_py()))
    offsets = locations["offset"].to_numpy()
    lengths = locations["length"].to_numpy()
    with fs.open_input_file(path) as stream:
        for run in coalesce_ranges(offsets, lengths):
            starts = offsets[run] - offsets[run.start]
            ends = starts + lengths[run]
            buffer = memoryview(stream.read_at(int(ends[-1]), int(offsets[run.start])))
            for start, end in zip(starts.tolist(), ends.tolist()):
                yield Record.unpack(buffer[start:end]).to_page()


def _iter_batches(rows: Iterable[dict]) -> Iterator[Columns]:
    rows = iter(rows)
    while batch := _next_batch(rows):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _next_batch(rows: Iterator[dict]) -> list[dict]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row.get("payload") or b"")
        if len(batch) == _MAX_BATCH_ROWS or n_bytes >= _MAX_BATCH_PAYLOAD_BYTES:
            break
    return batch
