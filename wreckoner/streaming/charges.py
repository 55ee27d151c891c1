"""Streaming deduplication of charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.schema import CHARGES
from wreckoner.sources.versioned import VersionedTable
from wreckoner.streaming.job import StreamJob

_CONTENT_TYPES = {
    name: dtype for name, dtype in CHARGES.types.items() if name != "received_ts"
}
_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _CONTENT_TYPES.items())


class DistinctCharges(StreamJob):
    """Deduplicate charges, appending each one only in the first batch that contains it.

    Duplicates match on every column except ``received_ts``. They can arrive arbitrarily late, so
    each batch is compared with the stored charges in the crash ID ranges that it affects.
    """

    name = "distinct-charges"

    @property
    def _charges(self) -> VersionedTable:
        return self._table("charges", _SCHEMA, by_crash=True)

    def _writer(self) -> DataStreamWriter:
        return (
            self._stream(CHARGES)
            .select(*_CONTENT_TYPES)
            .writeStream.foreachBatch(self._take_in)
        )

    def _take_in(self, charges: DataFrame, batch_id: int) -> None:
        self._charges.compact(before=batch_id)
        existing = self._charges.read(before=batch_id, near=charges)
        flagged = charges.selectExpr("*", "true is_new").union(
            existing.selectExpr("*", "false")
        )
        # Partial aggregation collapses duplicates before the shuffle; an anti join would not.
        deduped = flagged.groupBy(*_CONTENT_TYPES).agg(
            F.bool_and("is_new").alias("is_new")
        )
        self._charges.append(deduped.where("is_new").drop("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self._charges.read()
