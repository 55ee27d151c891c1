"""The standard analyses, grouped by crash year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.analyses.base import Analysis, Count
from wreckoner.analyses.facts import FactTables
from wreckoner.analyses.standard import STANDARD_ANALYSES
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import HotKeys, salted_join
from wreckoner.schema import Table
from wreckoner.session import run_concurrently
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.scratch import materialize, temporary_folder

_GROUP_COLUMNS = ["crash_year"]


def run_analyses_by_year(
    tables: Catalog, analyses: Sequence[Analysis] = STANDARD_ANALYSES
) -> DataFrame:
    """Run each analysis per crash year, as if the tables were filtered to that year's crashes.

    A crash's year comes from its earliest person or vehicle timestamp; crashes without a timestamp
    are excluded. All years are computed together, so cost does not grow with the number of years.
    """
    spark = tables.units.sparkSession
    facts = FactTables(tables, analyses)
    timestamps = union_by_name(
        df.select("crash_id", "crash_ts") for df in (tables.persons, tables.units)
    )
    crash_years = (
        timestamps.dropna()
        .groupBy("crash_id")
        .agg(F.expr("year(min(crash_ts)) AS crash_year"))
    )

    with temporary_folder(spark, "yearly-facts") as folder:
        crash_years = materialize(crash_years, folder)

        def with_crash_year(table: Table) -> DataFrame:
            hot_keys = HotKeys.find(tables[table], ["crash_id"])
            return materialize(
                salted_join(facts.of(table), crash_years, hot_keys), folder
            )

        yearly_facts = Catalog(with_crash_year).load(spark, facts.tables)

        def run_analysis(analysis: Analysis) -> DataFrame:
            counts = analysis.tally(
                facts.select(analysis, yearly_facts, _GROUP_COLUMNS), _GROUP_COLUMNS
            )
            if isinstance(analysis, Count):
                counts = counts.unionByName(
                    crash_years.selectExpr(*_GROUP_COLUMNS, "0 AS n")
                )
            return materialize(analysis.report_rows(counts, _GROUP_COLUMNS))

        return union_by_name(run_concurrently(spark, run_analysis, analyses))
