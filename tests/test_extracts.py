"""Tests for extract ingestion. All lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.messy_tables import generate_messy_lines
from tests.support import (
    EXTRACT_LINES_DDL,
    assert_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)
from wreckoner.functions.csv_fields import BYTE_ORDER_MARK, split_record
from wreckoner.operators import skew
from wreckoner.schema import CHARGES, UNITS
from wreckoner.session import session_settings
from wreckoner.sources import extracts
from wreckoner.sources.delivered_files import number_lines, read_text
from wreckoner.sources.extract_store import ExtractStore


def create_lines_df(spark, *files: tuple[str, list[str]]):
    rows = [
        (file_id, feed, line_no, text)
        for file_id, (feed, lines) in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]
    return create_df(spark, EXTRACT_LINES_DDL, rows[::-1])


def reference_split_record(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def test_split_record_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    lines += ['"' + 'a""' * 100_000 + '",' + "b," * 100_000, '"a\nb",c\n']
    lines_df = create_df(spark, "line string", [(line,) for line in lines])
    actual = collect_rows(lines_df.select("line", split_record(F.col("line"))))
    assert dict(actual) == {line: reference_split_record(line) for line in lines}


def test_header_validation(spark):
    lines_df = create_lines_df(
        spark,
        ("charges", [f'{BYTE_ORDER_MARK}"Charge" , CRASH_ID,', "x,1,"]),
        ("charges", ["unit_nbr"]),
        ("damages", ["crash_id,CRASH_ID", "1,1", ""]),
        ("weather", ["crash_id"]),
    )
    headers_df = extracts.check_headers(lines_df)
    assert_rows(
        headers_df.select("file_id", "n_columns", "missing", "accepted", "n_lines"),
        [
            (1, 3, "", True, 1),
            (2, 1, "charge,crash_id", False, 0),
            (3, 2, "", False, 2),
            (4, 1, "", True, 0),
        ],
    )


def test_casts_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    header = "CHARGE,NOTE,CRASH_ID"
    valid = ['"a,""b""",n,-007', '"",n,+1', " NA ,,9223372036854775808"]
    invalid = {
        "  ": "blank",
        header: "repeated_header",
        'a"b,n,1': "bad_quotes",
        "a,1": "field_count",
    }
    store = ExtractStore(spark, str(tmp_path))
    store.replace(
        create_lines_df(
            spark, ("charges", [header, "stale,n,1"]), ("damages", ["x", "stale"])
        )
    )
    store.replace(
        create_lines_df(
            spark, ("charges", [header, *valid, *invalid]), ("", ["x", " "])
        )
    )

    charges_df = store.accepted(CHARGES)
    assert_rows(
        charges_df.select("crash_id", "charge", "unit_nbr", "extra_fields", "complete"),
        [
            (-7, 'a,"b"', None, [("note", "n")], True),
            (None, None, None, [("note", "n")], False),
            (None, " NA ", None, [("note", None)], False),
        ],
    )
    assert_rows(
        store.quarantined().select("feed", "line_text", "reason"),
        [("charges", *rejection) for rejection in invalid.items()]
        + [("", " ", "bad_header")],
    )
    assert_rows(store.totals(), [("charges", 1, 0, 3, 4), ("", 1, 1, 0, 1)])


def test_timestamps_are_parsed_without_timezone_adjustment(spark, tmp_path):
    header = ",".join([*UNITS.required, "crash_ts"])
    values = "1," * len(UNITS.required)
    store = ExtractStore(spark, str(tmp_path))
    dst_gap_ts = datetime(2021, 3, 14, 2, 30)
    store.replace(
        create_lines_df(
            spark, ("units", [header, f"{values}{dst_gap_ts}", f"{values}NA"])
        )
    )
    assert_rows(store.accepted(UNITS).select("crash_ts"), [(dst_gap_ts,), (None,)])


def test_infers_column_types(spark):
    columns = [
        ("int", ["-2147483648", "02134", ""]),
        ("bigint", ["2147483648", "1", '"2"']),
        ("double", ["9223372036854775808", "1", "1"]),
        ("double", ["1.50", "-2", ""]),
        ("timestamp", ["2024-02-29 23:59:59", "2021-03-14 02:30:00", ""]),
        ("string", ["2023-02-29 00:00:00", "", ""]),
        ("string", ["2023-02-28 00:00:00", "1", ""]),
        ("string", ["1", "2", "NA"]),
        ("string", [" 1", "", ""]),
        ("string", ["1.", "", ""]),
        ("string", ["", '""', ""]),
    ]
    header = ",".join(["crash_id", *(f"c{n}" for n in range(1, len(columns)))])
    rows = [",".join(row) for row in zip(*(values for _, values in columns))]
    result = extracts.infer_column_types(
        create_lines_df(spark, ("damages", [header, *rows, "broken"]))
    )
    assert_rows(
        result.select("position", "inferred_type"),
        enumerate((c[0] for c in columns), 1),
    )


def test_falls_back_to_shuffle_join_when_headers_exceed_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch
):
    lines_df = create_df(spark, EXTRACT_LINES_DDL, generate_messy_lines(4))

    def run_validation():
        validated_df = extracts.validate_lines(
            lines_df, extracts.check_headers(lines_df)
        )
        return validated_df.select("file_id", "line_no", "reason")

    broadcast_df = run_validation()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = run_validation()
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_rows(shuffled_df, collect_rows(broadcast_df))


@pytest.mark.parametrize("line_end, last_end", [("\n", "\n"), ("\r\n", "")])
def test_preserves_line_numbers_across_file_splits(spark, tmp_path, line_end, last_end):
    lines = ["crash_id", *(f"é{n}" if n % 7 else "" for n in range(1, 900))]
    files = {
        "units/a b.csv": lines,
        "feed=x+y/2021/b.csv": [BYTE_ORDER_MARK + lines[0], *lines],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes((line_end.join(content) + last_end).encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        text_df = read_text(spark.read, str(tmp_path))
        assert text_df.select("block").distinct().count() > 3
        lines_df = number_lines(text_df).select("feed", "line_no", "line_text")
    assert_rows(
        lines_df,
        [
            (feed, line_no, text)
            for feed, content in zip(["units", "x+y"], files.values())
            for line_no, text in enumerate(content, 1)
        ],
    )
