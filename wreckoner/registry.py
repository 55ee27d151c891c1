"""Registry of queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from wreckoner.streaming import charges, counters, ingest, leads, report
from wreckoner.streaming.job import StreamJob

# Every public function in these modules takes a SparkSession and a directory of Parquet tables.
_QUERY_MODULES = (
    "analyses.queries",
    "plans.queries",
    "sources.queries",
    "quality.queries",
    "warehouse.queries",
    "insights.queries",
    "linkage.queries",
    "estimates.queries",
    "models.queries",
    "analyses.lookups",
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        report.LiveReport,
        ingest.ExtractIngest,
        counters.MaleDeathAlerts,
        counters.DailyUnitCounts,
        counters.AlcoholZipRanking,
        counters.CurrentInjuryCounts,
        charges.DistinctCharges,
        leads.HitAndRunMatches,
    )
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (import_module(f"wreckoner.{name}") for name in _QUERY_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
