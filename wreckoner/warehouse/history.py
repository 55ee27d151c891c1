"""History of injury severity changes across supplements (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.times import month_start
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.sequences import OrderedScan
from wreckoner.operators.skew import HotKeys
from wreckoner.schema import PERSON_KEY


def injury_history(persons: DataFrame) -> DataFrame:
    """Return one row per person and validity interval of their recorded injury severity.

    Ties on ``received_ts`` go to the greatest severity by code point. A person's versions have no
    overlaps or gaps, and the current version has a null ``valid_to``, so the history supports
    point-in-time lookups.
    """
    valid_persons = persons.dropna(subset=PERSON_KEY)
    hot_keys = HotKeys.find(valid_persons, PERSON_KEY)
    reports = valid_persons.groupBy(
        *PERSON_KEY, F.col("received_ts").alias("valid_from")
    ).agg(F.max("prsn_injry_sev_id").alias("severity"))

    lag_scan = OrderedScan(["valid_from"], previous={"before": "struct(severity)"})
    changes = lag_scan.over_groups(reports, hot_keys).where(
        "NOT before <=> struct(severity)"
    )

    version_scan = OrderedScan(
        ["valid_from"], totals={"n": "1"}, following={"valid_to": "valid_from"}
    )
    return version_scan.over_groups(changes.drop("before"), hot_keys).selectExpr(
        *PERSON_KEY, "int(n) AS version_no", "severity", "valid_from", "valid_to"
    )


def death_toll_by_month(history: DataFrame) -> DataFrame:
    """Return the cumulative death toll at each month end, from the first report to the last.

    ``history`` is the output of :func:`injury_history`. A death is added in the month it is
    reported, and subtracted in the month a supplement retracts it.
    """
    changes = history.where("severity = 'KILLED'").selectExpr(
        "stack(2, valid_from, true, valid_to, false) AS (time, added)"
    )
    month = month_start("valid_from")
    calendar = history.agg(
        F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH"))
    )
    month_spine = calendar.toDF("months").selectExpr("explode(months) AS report_month")
    events = changes.dropna().select(month_start("time").alias("report_month"), "added")
    monthly_counts = (
        union_by_name([events, month_spine])
        .groupBy("report_month")
        .agg(
            F.expr("count_if(added) AS n_added"),
            F.expr("count_if(NOT added) AS n_withdrawn"),
        )
    )
    running_total = OrderedScan(
        ["report_month"], totals={"n_dead": "n_added - n_withdrawn"}
    )
    return running_total.over_all(monthly_counts)
