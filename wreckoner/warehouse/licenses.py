"""Licence restrictions and endorsements, aggregated per driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.operators.frames import union_by_name
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.catalog import Catalog

CONDITION_KINDS = ("restriction", "endorsement")


def license_conditions(tables: Catalog) -> DataFrame:
    """Union restrictions and endorsements as (unit key, ``kind``, ``label``), dropping nulls."""
    restrictions = tables.restrictions.selectExpr(
        *UNIT_KEY, "'restriction' AS kind", "drvr_lic_restric_id AS label"
    )
    endorsements = tables.endorsements.selectExpr(
        *UNIT_KEY, "'endorsement' AS kind", "drvr_lic_endors_id AS label"
    )
    return restrictions.union(endorsements).dropna()


def conditions_per_driver(tables: Catalog) -> DataFrame:
    """Return the distinct restrictions and endorsements for each unit that has a driver.

    Unknown and ``NONE`` labels are excluded. Each kind gets a count and a pipe-delimited list in
    code point order. List size is bounded by the number of distinct labels, not by the row count.
    """
    conditions = license_conditions(tables).where(
        P.is_known("label") & (F.col("label") != "NONE")
    )
    drivers = tables.persons.where(P.is_any_driver()).selectExpr(
        *UNIT_KEY, "true AS driven"
    )
    aggs = (
        F.expr(f"collect_set(if(kind = '{k}', label, NULL)) AS {k}")
        for k in CONDITION_KINDS
    )
    combined = union_by_name([drivers.dropna(), conditions])
    units = combined.groupBy(*UNIT_KEY).agg(F.expr("bool_or(driven) AS driven"), *aggs)
    exprs = []
    for kind in CONDITION_KINDS:
        exprs.append(f"size({kind}) AS n_{kind}s")
        exprs.append(
            f"if(size({kind}) > 0, array_join(sort_array({kind}), '|'), NULL) AS {kind}s"
        )
    return units.where("driven").selectExpr(*UNIT_KEY, *exprs)
