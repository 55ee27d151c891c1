"""Generators for small, synthetic crash tables that cover data quality edge cases.

Values are sampled from short lists so that ties, duplicates and nulls are common. The data is
skewed: one crash accounts for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from wreckoner.schema import TABLES, Table

SKEWED_CRASH_ID = 9_999_999_999

_DAMAGE_RATINGS = [
    "NO DAMAGE",
    "DAMAGED 1 LOWEST",
    "DAMAGED 4",
    " damaged  3",
    "DAMAGED 77",
    "NA",
]
_SEVERE_RATINGS = ["DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST"]
_COLUMN_VALUES = {
    "unit_nbr": [1, 1, 1, 2, 2, 2],
    "prsn_nbr": [1, 1, 1, 2, 9, -1],
    "vin": [f"TESTVIN{n:010d}" for n in range(90)]
    + ["0" * 17] * 12
    + ["NA", "A" * 17 + "\n"],
    "veh_body_styl_id": [
        "VAN",
        "VAN",
        "PASSENGER CAR, 4-DOOR",
        "PATROL MOTORCYCLE",
        "van ",
        "NA",
    ],
    "veh_make_id": [
        "ALPHA",
        "BETA",
        "GAMMA",
        "DELTA",
        "Éclair",
        "alpha",
        "NA",
        "",
        "😀",
        "～",
    ],
    "veh_mod_year": [2001, 2015, 2022, 0, 9999],
    "veh_color_id": [f"COLOR {n}" for n in range(13)],
    "veh_lic_state_id": [f"S{n}" for n in range(32)],
    "veh_hnr_fl": ["Y", "N", "N", " y"],
    "fin_resp_type_id": [
        "LIABILITY INSURANCE",
        "FLEET INSURANCE",
        "INSURANCE BINDER",
        "NONE",
    ],
    "veh_dmag_scl_1_id": _DAMAGE_RATINGS + _SEVERE_RATINGS * 2,
    "veh_dmag_scl_2_id": _DAMAGE_RATINGS + _SEVERE_RATINGS * 2,
    "contrib_factr_id": [
        "NONE",
        "NONE",
        "NONE",
        "ALCOHOL IMPAIRMENT",
        "EXCESS SPEED",
        "NA",
    ],
    "prsn_type_id": ["DRIVER"] * 4 + ["DRIVER OF MOTORCYCLE TYPE VEHICLE", "PASSENGER"],
    "prsn_gndr_id": ["MALE", "MALE", "MALE", "FEMALE", "UNKNOWN"],
    "prsn_age": [0, 17, 19, 24, 40, 67, 110, -1, 999],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", "GROUP C", "NA"],
    "prsn_injry_sev_id": [
        "KILLED",
        "KILLED",
        "NOT INJURED",
        "MINOR INJURY",
        "UNKNOWN",
        "NA",
    ],
    "death_cnt": [0, 1, 1, 2, 3, -1],
    "prsn_airbag_id": ["NOT DEPLOYED", "NOT DEPLOYED", "DEPLOYED, WHEEL", "UNKNOWN"],
    "prsn_rest_id": ["BELTED", "NONE", "NA"],
    "prsn_alc_rslt_id": ["Positive", "Positive", "Negative", "POSITIVE", "NA"],
    "prsn_bac_test_rslt": [
        "0.08",
        "0.079",
        "0.1",
        "0.142",
        "0,12",
        "0.1234",
        "0.2\n",
        "PENDING",
    ],
    "drvr_lic_type_id": [
        "DRIVER LICENSE",
        "DRIVER LICENSE",
        "COMMERCIAL DRIVER LIC.",
        "ID CARD",
    ],
    "drvr_lic_cls_id": ["CLASS C", "CLASS C", "NA", "UNLICENSED", "UNKNOWN"],
    "drvr_lic_state_id": ["Northland", "Southland", "Eastland", "Westland", "NA"],
    "drvr_zip": [
        "02134",
        "02134-1234",
        "70001",
        "70002",
        "70003",
        "7000",
        "70004\n",
        "NA",
    ],
    "charge": ["SPEEDING"] * 6
    + ["NO INSURANCE/NO LICENSE", "IGNORÓ LA SEÑAL"] * 4
    + [
        "speding",
        " Speeding  ",
        "IGNORO LA SENAL",
        'PASSED "GIVE WAY", N\\B',
        "",
        "NA",
    ],
    "citation_nbr": ["T1", "T2"],
    "damaged_property": [
        "GUARD RAIL",
        "café awning",
        " none ",
        "NA",
        "",
        '12" PIPE,\r\nE\\B',
    ],
    "drvr_lic_restric_id": ["EYEWEAR REQUIRED", "ALCOHOL LOCK", "NONE", "NA", ""],
    "drvr_lic_endors_id": ["TWO-WHEELER", "HAZARDOUS LOADS", "NONE", "UNKNOWN"],
}

# Covers DST transitions in the test session's time zone, and year boundaries.
_BASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 1, 30),
    datetime(2021, 12, 31, 23, 30),
    datetime(2022, 3, 14, 1, 30),
    datetime(2022, 11, 6, 0, 30),
    datetime(2023, 6, 30, 23, 30),
    datetime(2023, 12, 2),
]
_TIME_OFFSETS = [timedelta(minutes=m) for m in (0, 0, 60, 61, 125, 500, 900, 1500)]
_ARRIVAL_DELAYS = [
    timedelta(microseconds=-1),
    timedelta(hours=5, microseconds=7),
    timedelta(days=30),
    timedelta(days=30, microseconds=1),
    timedelta(days=200),
]
_ROW_COUNTS = {"units": 330, "persons": 330, "charges": 150}


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    crash_times = {5_000_000_000 + n: rng.choice(_BASE_TIMESTAMPS) for n in range(70)}

    def generate_row(table: Table) -> dict:
        crash_id = (
            SKEWED_CRASH_ID if rng.random() < 1 / 3 else rng.choice(list(crash_times))
        )
        crash_ts = crash_times.get(crash_id, rng.choice(_BASE_TIMESTAMPS)) + rng.choice(
            _TIME_OFFSETS
        )
        values = {name: rng.choice(options) for name, options in _COLUMN_VALUES.items()}
        values.update(crash_id=crash_id, crash_ts=crash_ts)
        if crash_id == SKEWED_CRASH_ID:
            values["unit_nbr"] = rng.choice([1, rng.randrange(-9, 70)])
        sampled_fields = {
            name: values.get(name) for name in table.types if rng.random() > 0.05
        }
        return {**sampled_fields, "received_ts": crash_ts + rng.choice(_ARRIVAL_DELAYS)}

    feeds = {}
    for table in TABLES:
        rows = [generate_row(table) for _ in range(_ROW_COUNTS.get(table.feed, 45))]
        redelivered = [
            {**r, "received_ts": r["received_ts"] + timedelta(days=9)}
            for r in rows[::11]
        ]
        feeds[table.feed] = rows + rows[::13] + redelivered
    return feeds


def format_csv_line(values: list) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    return ",".join(format_field(value) for value in values)


def generate_messy_lines(seed: int) -> list[tuple]:
    """Render messy rows as raw CSV extract lines, including malformed headers and records."""
    rng = random.Random(seed)
    feeds = generate_messy_feeds(seed)
    corruptions = [
        lambda line, header: line[: len(line) // 2],
        lambda line, header: line + ",surplus",
        lambda line, header: line.replace(",", ',"', 1),
        lambda line, header: header,
        lambda line, header: header.lstrip("\N{BYTE ORDER MARK}"),
        lambda line, header: "  ",
        lambda line, header: "",
    ]
    files = [("weather", ["crash_id,sky", "1,clear", "2"]), ("damages", ["CRASH_ID"])]
    for table in TABLES:
        columns = [name for name in table.types if name != "received_ts"]
        layouts = [
            columns,
            columns[::-1],
            [*columns, "mile_point"],
            columns[1:],
            [*columns, columns[0]],
        ]
        for layout_index, names in enumerate(layouts):
            header = (", " if layout_index == 1 else ",").join(names).upper()
            header = "\N{BYTE ORDER MARK}" + header if layout_index == 2 else header
            lines = [header]
            for row in feeds[table.feed][layout_index::3][
                : 200 if layout_index < 3 else 4
            ]:
                mile_point = rng.choice([1.5, 2, None])
                line = format_csv_line(
                    [{**row, "mile_point": mile_point}.get(name) for name in names]
                )
                corrupt = rng.choice(corruptions) if rng.random() < 0.2 else None
                lines.append(corrupt(line, header) if corrupt else line)
            files.append((table.feed, lines))
    return [
        (file_id, feed, 5 + 2 * index, text)
        for file_id, (feed, lines) in enumerate(files)
        for index, text in enumerate(lines)
    ]
