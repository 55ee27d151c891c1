"""Weighted sampling by crash ID that preserves referential integrity across all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import HotKeys, salted_join
from wreckoner.schema import PERSONS, TABLES, Table
from wreckoner.session import run_concurrently
from wreckoner.sources import files
from wreckoner.sources.catalog import Catalog, folder_paths
from wreckoner.sources.parquet_files import overwrite_table
from wreckoner.sources.scratch import materialize, temporary_folder


def write_sample(
    catalog: Catalog, output_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Write a stratified sample of all six tables to ``output_dir``.

    Includes every fatal crash and about one in ``one_in`` others. Overwrites any existing sample.

    Sampling hashes the crash ID and seed, so it is deterministic and independent of crash size,
    time and row order. Returns each sampled crash's ``weight`` (the number of crashes it
    represents) and ``n_rows`` (its total row count across the output tables).
    """
    spark = catalog.persons.sparkSession
    is_sampled = F.expr(f"pmod(xxhash64(crash_id, {seed}), {one_in}) = 0")
    fatal_ids_df = catalog.persons.where(P.is_killed()).select("crash_id").distinct()
    hot_keys = HotKeys.find(
        union_by_name(catalog[table].select("crash_id") for table in TABLES),
        ["crash_id"],
    )
    table_paths = folder_paths(output_dir)
    # A sample has the same layout as its source tables, so a marker file distinguishes them.
    marker_path = files.join(output_dir, "_SAMPLE")
    if not files.exists(spark, marker_path) and any(
        files.exists(spark, path) for path in table_paths.values()
    ):
        raise FileExistsError(f"{output_dir} holds tables that are no earlier sample")
    files.write_line(spark, marker_path, "")

    def write_table_sample(table: Table) -> DataFrame:
        source_df = catalog[table].where("crash_id IS NOT NULL")
        flagged_df = salted_join(
            source_df, fatal_ids_df.withColumn("_fatal", F.lit(True)), hot_keys, "left"
        )
        sampled_df = flagged_df.where(F.col("_fatal") | is_sampled).select(
            *source_df.columns
        )
        written_df = overwrite_table(sampled_df, table_paths[table.name])
        is_killed = P.is_killed() if table is PERSONS else F.lit(False)
        return written_df.select("crash_id", is_killed.alias("killed"))

    with temporary_folder(spark, "sample") as temp_dir:
        fatal_ids_df = materialize(fatal_ids_df, temp_dir)
        combined_df = union_by_name(run_concurrently(spark, write_table_sample, TABLES))
    return combined_df.groupBy("crash_id").agg(
        F.expr(f"if(bool_or(killed), 1, {one_in}) AS weight"),
        F.expr("count(*) AS n_rows"),
    )
