"""Anonymize person records for public release using k-anonymity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckoner.operators.frames import union_by_name
from wreckoner.operators.skew import lookup_join
from wreckoner.schema import PERSONS
from wreckoner.sources.parquet_files import overwrite_table
from wreckoner.sources.scratch import materialize, temporary_folder
from wreckoner.warehouse.current import deduplicate_records

_QUASI_IDENTIFIERS = {
    "crash_year": "year(crash_ts)",
    "gender": "prsn_gndr_id",
    "ethnicity": "prsn_ethnicity_id",
    "age_band": "if(prsn_age BETWEEN 0 AND 110, prsn_age - prsn_age % 10, NULL)",
    "zip_area": r"if(drvr_zip RLIKE r'\A[0-9]{5}', left(drvr_zip, 5), NULL)",
}

# Each level is (quasi-identifiers to suppress, number of ZIP digits to keep).
_GENERALIZATION_LEVELS = (
    ((), 5),
    ((), 3),
    (("zip_area",), 0),
    (("zip_area", "ethnicity", "age_band"), 0),
    (tuple(_QUASI_IDENTIFIERS), 0),
)


def write_release(persons: DataFrame, path: str, min_group_size: int = 5) -> DataFrame:
    """Write one de-identified row per current person record, overwriting any previous release.

    A record is released at the first level where at least ``min_group_size`` remaining records
    share its quasi-identifiers. Level 0 keeps year, gender, ethnicity, age band and ZIP code. Level
    1 truncates the ZIP to three digits, 2 suppresses it, 3 also suppresses ethnicity and age, and 4
    releases the rest with no quasi-identifiers. Severity and alcohol result are always included.
    """
    quasi_id_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in _QUASI_IDENTIFIERS.items()
    )
    records = deduplicate_records(persons, PERSONS).selectExpr(
        f"struct({quasi_id_sql}) AS description",
        "prsn_injry_sev_id AS severity",
        "prsn_alc_rslt_id AS alcohol_result",
    )
    with temporary_folder(persons.sparkSession, "release") as temp_dir:
        records = materialize(records, temp_dir)
        levels = materialize(
            _assign_release_levels(
                records.groupBy("description").count(), min_group_size
            ),
            temp_dir,
        )
        row_bytes = "160 + 2 * length(string(description))"
        released = lookup_join(records, levels, ["description"], row_bytes)
        columns = ["release_level", "shown.*", "severity", "alcohol_result"]
        return overwrite_table(released.select(*columns), path)


def _assign_release_levels(remaining: DataFrame, min_group_size: int) -> DataFrame:
    """Map each counted ``description`` to its ``release_level`` and generalized ``shown`` value."""
    released = []
    for level, (suppressed, zip_digits) in enumerate(_GENERALIZATION_LEVELS):
        fields = {name: F.col("description")[name] for name in _QUASI_IDENTIFIERS}
        fields["zip_area"] = F.substring(fields["zip_area"], 1, zip_digits)
        generalized = F.struct(
            *(
                F.when(F.lit(name not in suppressed), col).alias(name)
                for name, col in fields.items()
            )
        )
        meets_min_size = (
            F.sum("count").over(Window.partitionBy("shown")) >= min_group_size
        )
        flagged = remaining.withColumn("shown", generalized).withColumn(
            "enough",
            meets_min_size if level < len(_GENERALIZATION_LEVELS) - 1 else F.lit(True),
        )
        released.append(
            flagged.where("enough").withColumn("release_level", F.lit(level))
        )
        remaining = flagged.where("NOT enough")
    return union_by_name(released).select("description", "release_level", "shown")
