"""Date and time helpers for timezone-naive timestamps.

Crash timestamps have no time zone. These helpers never convert through the session time zone, so
results do not depend on daylight saving time or the cluster's location.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from text like ``2023-07-01`` or ``2023-07-01 12:30:00``."""
    return F.lit(text).cast("timestamp_ntz")


def month_start(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)")


def as_utc_timestamp(column: str) -> Column:
    """Interpret a naive timestamp as UTC. Watermarks require timezone-aware timestamps."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal("1970-01-01"), F.col(column))
    )


def arrival_period_filters(*cutoffs: str) -> dict[str, Column]:
    """Return named filters that split rows by ``received_ts`` at the given ascending cutoffs.

    There is one more period than there are cutoffs, and each row falls in exactly one period.
    """
    received = F.col("received_ts")
    names = ["from-start", *(f"from-{cutoff}" for cutoff in cutoffs)]
    starts = [
        F.lit(True),
        *(received >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
    ]
    ends = [
        *(received < timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return {name: start & end for name, start, end in zip(names, starts, ends)}
