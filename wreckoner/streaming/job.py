"""Base class for streaming jobs, handling file sources, checkpoints and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from wreckoner.schema import Table
from wreckoner.session import session_settings
from wreckoner.sources import files
from wreckoner.sources.versioned import VersionedTable

# Defaults that the session can override. RocksDB keeps state on disk rather than on the heap.
# No-data micro-batches are disabled because no job's output depends on a watermark.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A job that reads new files under ``landing`` and stores its results under ``folder``.

    Parquet deliveries land in a subfolder per feed, such as ``landing/persons``, and each file must
    appear atomically. Spark's checkpoint records the files in each batch, and writes are versioned
    by batch ID, so a restarted job neither loses nor duplicates rows.
    """

    name: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        max_files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.max_files_per_batch = max_files_per_batch

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result. Safe to call while the job is running."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or run once if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STREAM_SETTINGS.items()
        }
        # UTC has no DST, so every day has 24 hours, matching the reports' timezone-naive times.
        with session_settings(
            self.spark, {**settings, "spark.sql.session.timeZone": "UTC"}
        ):
            writer = self._writer().trigger(**trigger)
            return writer.start(checkpointLocation=self._path("checkpoint"))

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)

    def _table(
        self, name: str, schema: str, key: tuple[str, ...] = (), by_crash: bool = False
    ) -> VersionedTable:
        return VersionedTable(self.spark, self._path(name), schema, key, by_crash)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # Moved files keep their original modification time and must not be skipped as too old.
        return reader.option("maxFileAge", "36500d")

    def _feed_folder(self, table: Table) -> str:
        folder = files.join(self.landing, table.feed)
        files.make_folder(self.spark, folder)
        return folder

    def _stream(self, table: Table) -> DataFrame:
        return self._reader().schema(table.ddl).parquet(self._feed_folder(table))
