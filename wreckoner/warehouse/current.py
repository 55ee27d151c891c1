"""Maintain the latest record per vehicle or person as supplements and duplicates arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.functions.sql import quoted
from wreckoner.operators.matching import semi_join_all
from wreckoner.operators.ranking import max_row_per_key, filter_upserts
from wreckoner.schema import Table
from wreckoner.sources import files
from wreckoner.sources.deliveries import DeliveryTable
from wreckoner.sources.versioned import VersionedTable


def get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest row per key by ``received_ts``, dropping rows with a null key column.

    Ties are broken by taking the greatest row, compared column by column, so the result is
    deterministic regardless of read order.
    """
    return max_row_per_key(df.dropna(subset=table.key), table.key, ["received_ts"])


def deduplicate_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest record per key, plus rows with a null key column deduplicated by content.

    Rows with an incomplete key are never superseded, because they cannot be matched to an entity.
    """
    content_cols = [quoted(name) for name in df.columns if name != "received_ts"]
    null_key_groups = df.where(_has_null_key(table)).groupBy(*content_cols)
    null_key_records = null_key_groups.agg(F.max("received_ts").alias("received_ts"))
    return get_latest_records(df, table).unionByName(null_key_records)


def _has_null_key(table: Table) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in table.key))


class CurrentTable:
    """A stored table of current records, with a quarantine table for rows with incomplete keys."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self._table = table
        self._records = VersionedTable(
            spark, files.join(path, "records"), table.ddl, table.key, by_crash=True
        )
        self.quarantine = DeliveryTable(
            spark, files.join(path, "quarantine"), table.ddl
        )

    def read(self) -> DataFrame:
        return self._records.read()

    def merge(self, df: DataFrame, delivery: str) -> None:
        """Upsert the named delivery, writing only rows that are new or supersede stored ones.

        The merge is idempotent, and the result does not depend on delivery order.
        """
        key = list(self._table.key)
        df = df.select(*self._table.types)
        self.quarantine.add(df.where(_has_null_key(self._table)), delivery)
        # Filter the stored records first to avoid shuffling them when the delivery is small.
        existing = semi_join_all(self._records.read(near=df), key, df)
        upserts = filter_upserts(
            get_latest_records(df, self._table), existing, key, ["received_ts"]
        )
        self._records.upsert(upserts.drop("replaced"))
