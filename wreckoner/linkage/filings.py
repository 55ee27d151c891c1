"""Deduplication of crashes filed under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.linkage.sightings import find_double_filed_groups
from wreckoner.operators.skew import lookup_join
from wreckoner.schema import Table
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.scratch import materialize

_ROW_BYTES = "96"


def merge_double_filings(tables: Catalog, scratch_dir: str | None = None) -> Catalog:
    """Return a catalog with each crash's duplicate filings merged under the lowest crash id.

    Assumes that filings number their vehicles and people consistently, with nulls comparing equal.
    Each vehicle and person keeps all rows, including duplicates, from the lowest-id filing that
    contains it. Other tables keep every row. ``scratch_dir`` is a folder for intermediate tables.
    """
    id_mapping = find_double_filed_groups(tables.units).select(
        "crash_id", "master_crash_id"
    )
    id_mapping = materialize(id_mapping, scratch_dir)

    def merge_table(table: Table) -> DataFrame:
        df = lookup_join(tables[table], id_mapping, ["crash_id"], _ROW_BYTES, "left")
        if table.key:
            join_key = F.struct(*table.key).alias("_member")
            entity_cols = [name for name in table.key if name != "crash_id"]
            grouped = df.where("master_crash_id IS NOT NULL").groupBy(
                "master_crash_id", *entity_cols
            )
            first_filings = grouped.agg(F.min("crash_id").alias("crash_id"))
            first_filings = materialize(
                first_filings.select(join_key, F.lit(True).alias("_first")), scratch_dir
            )
            df = lookup_join(
                df.select("*", join_key), first_filings, ["_member"], _ROW_BYTES, "left"
            )
            df = df.where("master_crash_id IS NULL OR _first")
        remapped = df.withColumn("crash_id", F.coalesce("master_crash_id", "crash_id"))
        return remapped.drop("master_crash_id", "_member", "_first")

    return Catalog(merge_table)
