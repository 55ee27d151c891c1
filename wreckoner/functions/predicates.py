"""Shared filter predicates for the business rules used across jobs.

Label comparisons are case- and whitespace-sensitive. A predicate on a null label evaluates to null,
so a filter drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckoner.functions.sql import quoted

# Labels from the police crash report form that the predicates match against.
CAR_BODY_STYLES = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "SPORT UTILITY VEHICLE",
    "VAN",
    "POLICE CAR/TRUCK",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
)
DRIVER_ROLES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")
VALID_LICENSE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
INVALID_LICENSE_CLASSES = ("UNLICENSED", "UNKNOWN")
NON_CASUALTY_SEVERITIES = ("NOT INJURED", "UNKNOWN")
SEVERE_DAMAGE_RATINGS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Injury levels in ascending order of severity.
SEVERITY_SCALE = (
    "NOT INJURED",
    "MINOR INJURY",
    "MODERATE INJURY",
    "SERIOUS INJURY",
    "KILLED",
)

# Placeholders that officers enter for missing values.
PLACEHOLDERS = ("NA", "UNKNOWN")


def is_known(column: str) -> Column:
    """True if the label is neither null nor a placeholder."""
    return ~F.col(column).isin(*PLACEHOLDERS)


def is_complete(df: DataFrame) -> Column:
    """True if no column of ``df`` is null or NaN, matching the rows that ``dropna`` keeps."""
    conditions = (
        (
            f"NOT isnan(nvl({quoted(name)}, double('NaN')))"
            if dtype in ("float", "double")
            else f"{quoted(name)} IS NOT NULL"
        )
        for name, dtype in df.dtypes
    )
    return F.expr(" AND ".join(conditions))


def is_car() -> Column:
    """True if the unit is a car. Excludes pickups and other trucks."""
    return F.col("veh_body_styl_id").isin(*CAR_BODY_STYLES)


def is_two_wheeler() -> Column:
    return F.col("veh_body_styl_id").contains("MOTORCYCLE")


def is_hit_and_run() -> Column:
    return F.col("veh_hnr_fl") == "Y"


def is_insured() -> Column:
    """True if the cover type ends with INSURANCE. Excludes binders and cards."""
    return F.col("fin_resp_type_id").endswith("INSURANCE")


def mentions_insurance() -> Column:
    """True if the cover type contains INSURANCE. Includes binders and cards."""
    return F.col("fin_resp_type_id").contains("INSURANCE")


def is_badly_damaged() -> Column:
    """True if both damage ratings are above level four."""
    first = F.col("veh_dmag_scl_1_id")
    second = F.col("veh_dmag_scl_2_id")
    return first.isin(*SEVERE_DAMAGE_RATINGS) & second.isin(*SEVERE_DAMAGE_RATINGS)


def is_driver() -> Column:
    """True if the person is a driver, excluding motorcyclists."""
    return F.col("prsn_type_id") == "DRIVER"


def is_any_driver() -> Column:
    """True if the person is a driver, including motorcyclists."""
    return F.col("prsn_type_id").isin(*DRIVER_ROLES)


def has_gender(gender: str) -> Column:
    return F.col("prsn_gndr_id") == gender


def has_license_type() -> Column:
    return F.col("drvr_lic_type_id").isin(*VALID_LICENSE_TYPES)


def is_licensed() -> Column:
    """True if the licence type and class are both valid. Class NA passes; a null class fails."""
    return has_license_type() & ~F.col("drvr_lic_cls_id").isin(*INVALID_LICENSE_CLASSES)


def is_killed() -> Column:
    return F.col("prsn_injry_sev_id") == "KILLED"


def is_hurt() -> Column:
    """True if the severity is neither NOT INJURED nor UNKNOWN, so NA and KILLED both pass."""
    return ~F.col("prsn_injry_sev_id").isin(*NON_CASUALTY_SEVERITIES)


def is_casualty() -> Column:
    """True if the severity explicitly records an injury or a death."""
    return F.col("prsn_injry_sev_id").isin(*SEVERITY_SCALE[1:])


def died_without_airbag() -> Column:
    """True if a driver was killed and the airbag did not deploy."""
    return is_driver() & is_killed() & (F.col("prsn_airbag_id") == "NOT DEPLOYED")


def is_alcohol_positive() -> Column:
    return F.col("prsn_alc_rslt_id") == "Positive"


def is_alcohol_tested() -> Column:
    return F.col("prsn_alc_rslt_id").isin("Positive", "Negative")


def is_speeding() -> Column:
    """True if the charge contains SPEED (case-insensitive substring match)."""
    return F.upper("charge").contains("SPEED")
