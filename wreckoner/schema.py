"""Schemas for the six tables in a police crash dataset.

There is no crash table: a crash is identified by a ``crash_id`` shared across rows. Apart from
``crash_id``, columns that end in ``_id`` hold text labels.
"""

from __future__ import annotations

from dataclasses import dataclass

UNIT_KEY = ["crash_id", "unit_nbr"]
PERSON_KEY = ["crash_id", "unit_nbr", "prsn_nbr"]


@dataclass(frozen=True, eq=False)
class Table:
    """An input table definition: feed name, column types, required columns and key columns."""

    feed: str
    types: dict[str, str]
    required: tuple[str, ...] = ("crash_id",)
    key: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"crash_{self.feed}"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


PERSONS = Table(
    feed="persons",
    types={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_nbr": "int",
        "prsn_type_id": "string",
        "prsn_gndr_id": "string",
        "prsn_age": "int",
        "prsn_ethnicity_id": "string",
        "prsn_injry_sev_id": "string",
        "death_cnt": "int",
        "prsn_airbag_id": "string",
        "prsn_rest_id": "string",
        "prsn_alc_rslt_id": "string",
        "prsn_bac_test_rslt": "string",
        "drvr_lic_type_id": "string",
        "drvr_lic_cls_id": "string",
        "drvr_lic_state_id": "string",
        "drvr_zip": "string",
        "crash_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
    },
    required=(
        "crash_id",
        "prsn_type_id",
        "prsn_gndr_id",
        "prsn_injry_sev_id",
        "death_cnt",
        "prsn_airbag_id",
        "prsn_ethnicity_id",
        "prsn_alc_rslt_id",
        "drvr_lic_type_id",
        "drvr_lic_cls_id",
        "drvr_lic_state_id",
        "drvr_zip",
    ),
    key=tuple(PERSON_KEY),
)

UNITS = Table(
    feed="units",
    types={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "vin": "string",
        "veh_body_styl_id": "string",
        "veh_make_id": "string",
        "veh_mod_year": "int",
        "veh_color_id": "string",
        "veh_lic_state_id": "string",
        "veh_hnr_fl": "string",
        "fin_resp_type_id": "string",
        "veh_dmag_scl_1_id": "string",
        "veh_dmag_scl_2_id": "string",
        "contrib_factr_id": "string",
        "crash_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
    },
    required=(
        "crash_id",
        "veh_body_styl_id",
        "veh_make_id",
        "veh_color_id",
        "veh_lic_state_id",
        "veh_hnr_fl",
        "fin_resp_type_id",
        "veh_dmag_scl_1_id",
        "veh_dmag_scl_2_id",
    ),
    key=tuple(UNIT_KEY),
)

CHARGES = Table(
    feed="charges",
    types={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_nbr": "int",
        "charge": "string",
        "citation_nbr": "string",
        "received_ts": "timestamp_ntz",
    },
    required=("crash_id", "charge"),
)

DAMAGES = Table(
    feed="damages",
    types={
        "crash_id": "bigint",
        "damaged_property": "string",
        "received_ts": "timestamp_ntz",
    },
)

RESTRICTIONS = Table(
    feed="restrictions",
    types={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "drvr_lic_restric_id": "string",
        "received_ts": "timestamp_ntz",
    },
)

ENDORSEMENTS = Table(
    feed="endorsements",
    types={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "drvr_lic_endors_id": "string",
        "received_ts": "timestamp_ntz",
    },
)

TABLES = (PERSONS, UNITS, CHARGES, DAMAGES, RESTRICTIONS, ENDORSEMENTS)


def get_table(name: str) -> Table:
    """Look up a table by its name (``crash_units``) or its feed (``units``)."""
    for table in TABLES:
        if name in (table.name, table.feed):
            return table
    raise ValueError(
        f"unknown table {name!r}; choose from {', '.join(t.name for t in TABLES)}"
    )
