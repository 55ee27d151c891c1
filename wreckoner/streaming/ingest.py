"""Streaming ingestion of CSV files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.sources import files
from wreckoner.sources.delivered_files import number_lines, read_text
from wreckoner.sources.extract_store import ExtractStore
from wreckoner.sources.scratch import temporary_folder
from wreckoner.streaming.job import StreamJob


class ExtractIngest(StreamJob):
    """Load each delivered CSV file into its feed's table exactly once, quarantining bad lines.

    The result is the number of files and lines loaded and rejected per feed. The rows themselves
    are in :attr:`store`. If records contain newlines, set :attr:`line_end` to the record delimiter.
    """

    name = "extract-ingest"
    line_end = "\n"

    @property
    def store(self) -> ExtractStore:
        return ExtractStore(self.spark, self._path("extracts"), file_id_type="string")

    def _writer(self) -> DataStreamWriter:
        files.make_folder(self.spark, self.landing)
        raw_text = read_text(self._reader(), self.landing, self.line_end)
        return raw_text.writeStream.foreachBatch(self._take_in)

    def _take_in(self, raw_text: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark, "delivered-lines") as temp_dir:
            self.store.add(number_lines(raw_text, temp_dir, self.line_end), batch_id)

    def result(self) -> DataFrame:
        return self.store.totals()
