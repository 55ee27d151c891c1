"""The ten analyses of the standard crash report.

Tables are joined on the crash ID alone: people are not matched to their own vehicle, and rows are
not deduplicated. Several analyses therefore count person-vehicle pairs, reported as ``n_pairs``.
See :mod:`wreckoner.analyses.own_vehicle` for the stricter, vehicle-level variants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.analyses.base import Analysis, Count, Leaders, Ranking, Selection
from wreckoner.functions import predicates as P
from wreckoner.operators.matching import (
    join_counted_rows,
    fold,
    semi_join_all,
    anti_join,
)
from wreckoner.operators.ranking import filter_to_top_values, top
from wreckoner.schema import CHARGES, DAMAGES, PERSONS, UNITS


def _positive_field(default: int):
    return field(default=default, metadata={"least": 1})


@dataclass(frozen=True)
class TopK(Ranking):
    k: int = _positive_field(5)

    @property
    def places(self) -> tuple[int, int]:
        return 1, self.k


@dataclass(frozen=True)
class CrashesWithMaleDeaths(Count):
    """Count crashes in which more than two males were killed.

    Sums ``death_cnt`` rather than counting rows. Rows with a null crash ID are grouped together
    and treated as one crash.
    """

    name = "crashes_with_male_deaths"
    reads = (PERSONS,)
    measure = "n_crashes"

    gender: str = "MALE"
    more_than: int = 2

    def selections(self, tables):
        killed = P.has_gender(self.gender) & P.is_killed()
        return {"deaths": Selection(PERSONS, killed, n="death_cnt")}

    def combine(self, crash_key, deaths):
        return (
            fold(deaths).where(f"n > {self.more_than}").selectExpr(*crash_key, "1 AS n")
        )


@dataclass(frozen=True)
class TwoWheelerCount(Count):
    """Count two-wheelers involved in crashes."""

    name = "two_wheeler_count"
    reads = (UNITS,)
    measure = "n_units"

    def selections(self, tables):
        return {"two_wheelers": Selection(UNITS, P.is_two_wheeler())}

    def combine(self, crash_key, two_wheelers):
        return two_wheelers


@dataclass(frozen=True)
class TopMakesNoAirbagDeaths(TopK):
    """Rank car makes in crashes where a driver died and the airbag did not deploy.

    Every car in the crash is counted once per matching driver.
    """

    name = "top_makes_no_airbag_deaths"
    reads = (PERSONS, UNITS)
    labels = ("make",)
    measure = "n_pairs"

    def selections(self, tables):
        return {
            "cars": Selection(UNITS, P.is_car(), labels=["veh_make_id"]),
            "dead_drivers": Selection(PERSONS, P.died_without_airbag()),
        }

    def combine(self, crash_key, cars, dead_drivers):
        return join_counted_rows(cars, dead_drivers, crash_key)


@dataclass(frozen=True)
class LicensedHitAndRunCount(Count):
    """Count hit-and-run vehicles in crashes where any vehicle has a licensed driver."""

    name = "licensed_hit_and_run_count"
    reads = (PERSONS, UNITS)
    measure = "n_units"

    def selections(self, tables):
        return {
            "fled": Selection(UNITS, P.is_hit_and_run()),
            "licensed": Selection(PERSONS, P.is_any_driver() & P.is_licensed()),
        }

    def combine(self, crash_key, fled, licensed):
        return semi_join_all(fold(fled), crash_key, licensed)


@dataclass(frozen=True)
class TopStateWithoutFemales(TopK):
    """Find the licence state with the most people in crashes that involve no females.

    An unknown gender is treated as not female. A row with a null crash ID keeps its state in the
    ranking but contributes 0 to the count.
    """

    name = "top_state_without_females"
    reads = (PERSONS,)
    labels = ("state",)
    measure = "n_persons"
    score = "if(crash_id IS NULL, 0, n)"

    k: int = _positive_field(1)
    without: str = "FEMALE"

    def selections(self, tables):
        return {
            "people": Selection(PERSONS, labels=["drvr_lic_state_id"]),
            "excluded": Selection(PERSONS, P.has_gender(self.without)),
        }

    def combine(self, crash_key, people, excluded):
        return anti_join(fold(people), crash_key, excluded)


@dataclass(frozen=True)
class InjuryMakes(Ranking):
    """Find the third to fifth most common vehicle makes in crashes with an injury or death.

    Vehicle rows with a null in any column are dropped, even if that column is not used.
    """

    name = "injury_makes_rank_3_to_5"
    reads = (PERSONS, UNITS)
    labels = ("make",)
    measure = "n_units"

    first: int = _positive_field(3)
    last: int = _positive_field(5)

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.first > self.last:
            raise ValueError(f"{self.name}: first must not come after last")

    @property
    def places(self) -> tuple[int, int]:
        return self.first, self.last

    def selections(self, tables):
        return {
            "vehicles": Selection(
                UNITS, P.is_complete(tables.units), labels=["veh_make_id"]
            ),
            "hurt": Selection(PERSONS, P.is_hurt()),
        }

    def combine(self, crash_key, vehicles, hurt):
        return semi_join_all(fold(vehicles), crash_key, hurt)


@dataclass(frozen=True)
class TopEthnicityPerBodyStyle(Leaders):
    """Find the most common ethnicity among all people in crashes involving each body style.

    A null ethnicity scores 0, so it ranks first only when there is no other value.
    """

    name = "top_ethnicity_per_body_style"
    reads = (PERSONS, UNITS)
    labels = ("body_style", "ethnicity")
    measure = "n_pairs"
    score = "if(sublabel IS NULL, 0, n)"

    def selections(self, tables):
        return {
            "vehicles": Selection(UNITS, labels=["veh_body_styl_id"]),
            "people": Selection(PERSONS, labels=["prsn_ethnicity_id"]),
        }

    def combine(self, crash_key, vehicles, people):
        return join_counted_rows(
            vehicles, people.withColumnRenamed("label", "sublabel"), crash_key
        )


@dataclass(frozen=True)
class TopAlcoholZipCodes(TopK):
    """Rank ZIP codes by positive alcohol tests in crashes involving a car.

    Each person who tested positive, regardless of role, is counted once per car in the crash.
    """

    name = "top_alcohol_zip_codes"
    reads = (PERSONS, UNITS)
    labels = ("zip",)
    measure = "n_pairs"

    def selections(self, tables):
        positive_with_zip = P.is_alcohol_positive() & F.col("drvr_zip").isNotNull()
        return {
            "positives": Selection(PERSONS, positive_with_zip, labels=["drvr_zip"]),
            "cars": Selection(UNITS, P.is_car()),
        }

    def combine(self, crash_key, positives, cars):
        return join_counted_rows(positives, cars, crash_key)


@dataclass(frozen=True)
class SevereInsuredNoPropertyDamage(Count):
    """Count crashes with a severely damaged, insured vehicle and no property damage record.

    Any damage record excludes the crash, regardless of its value. Rows with a null crash ID count
    as one crash.
    """

    name = "severe_insured_no_property_damage"
    reads = (UNITS, DAMAGES)
    measure = "n_crashes"

    def selections(self, tables):
        return {
            "wrecks": Selection(UNITS, P.is_insured() & P.is_badly_damaged()),
            "damages": Selection(DAMAGES),
        }

    def combine(self, crash_key, wrecks, damages):
        return anti_join(fold(wrecks), crash_key, damages).selectExpr(
            *crash_key, "1 AS n"
        )


@dataclass(frozen=True)
class TopSpeedingMakes(TopK):
    """Rank makes across all vehicles in crashes that meet three conditions.

    The crash must have a speeding charge, a licensed person in any role, and a vehicle whose plate
    state and colour are both among the most common for cars.
    """

    name = "top_speeding_makes"
    reads = (PERSONS, UNITS, CHARGES)
    labels = ("make",)
    measure = "n_units"
    overall = ("fleet",)
    looks = ("veh_lic_state_id", "veh_color_id")

    n_states: int = _positive_field(25)
    n_colors: int = _positive_field(10)

    @property
    def fleet(self) -> Selection:
        """Car counts by plate state and colour. Rows with a null crash ID are kept with count 0."""
        return Selection(UNITS, P.is_car(), self.looks, n="crash_id IS NOT NULL")

    def common_states(
        self, fleet: DataFrame, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the most common plate states as ``label`` and ``position``, with null last.

        Null never displaces a state. It is ranked last rather than filtered out so that states and
        colours share the same aggregate and Spark scans the vehicles once for both.
        """
        state_color_counts = fold(fleet.drop("crash_id"))
        state_counts = fold(
            state_color_counts.selectExpr(
                *group_columns, "label", "if(label IS NULL, -1, n) AS n"
            )
        )
        return top(state_counts, "label", "n", self.n_states, by=group_columns)

    def common_colors(
        self, fleet: DataFrame, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the most common colours, including null, as ``sublabel`` and ``position``."""
        color_counts = fold(fold(fleet.drop("crash_id")).drop("label"))
        return top(color_counts, "sublabel", "n", self.n_colors, by=group_columns)

    def selections(self, tables):
        return {
            "makes": Selection(UNITS, labels=["veh_make_id"]),
            "speeding": Selection(CHARGES, P.is_speeding()),
            "licensed": Selection(PERSONS, P.is_licensed()),
            "looks": Selection(UNITS, labels=self.looks),
            "fleet": self.fleet,
        }

    def combine(self, crash_key, makes, speeding, licensed, looks, fleet):
        group_columns = crash_key[:-1]
        common_units = filter_to_top_values(
            looks, self.common_states(fleet, group_columns), [*group_columns, "label"]
        )
        common_units = filter_to_top_values(
            common_units,
            self.common_colors(fleet, group_columns),
            [*group_columns, "sublabel"],
        )
        return semi_join_all(fold(makes), crash_key, speeding, common_units, licensed)


STANDARD_ANALYSES: tuple[Analysis, ...] = (
    CrashesWithMaleDeaths(),
    TwoWheelerCount(),
    TopMakesNoAirbagDeaths(),
    LicensedHitAndRunCount(),
    TopStateWithoutFemales(),
    InjuryMakes(),
    TopEthnicityPerBodyStyle(),
    TopAlcoholZipCodes(),
    SevereInsuredNoPropertyDamage(),
    TopSpeedingMakes(),
)


def get_analysis(name: str, parameters: Mapping[str, object] | None = None) -> Analysis:
    """Instantiate the named standard analysis with optional parameter overrides."""
    analysis_classes = {analysis.name: type(analysis) for analysis in STANDARD_ANALYSES}
    if name not in analysis_classes:
        raise ValueError(
            f"unknown analysis {name!r}; choose from {', '.join(analysis_classes)}"
        )
    valid_parameters = [parameter.name for parameter in fields(analysis_classes[name])]
    for parameter in parameters or {}:
        if parameter not in valid_parameters:
            choices = ", ".join(valid_parameters) or "none"
            raise ValueError(
                f"{name} has no parameter {parameter!r}; it takes {choices}"
            )
    return analysis_classes[name](**(parameters or {}))
