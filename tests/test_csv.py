"""Tests for CSV sources, sinks and the catalog. All edge-case strings are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from datetime import datetime

import pytest

from tests.support import assert_rows, create_df, collect_rows
from wreckoner.cli import main
from wreckoner.functions.predicates import is_complete
from wreckoner.schema import CHARGES, DAMAGES
from wreckoner.session import session_settings
from wreckoner.sources.catalog import Catalog, describe, open_csv, open_parquet
from wreckoner.sources.csv_files import (
    read_count,
    read_export,
    scan_csv,
    write_count,
    write_csv,
)
from wreckoner.sources.csv_tables import CsvFormat, InputError, read_csv_by_name
from wreckoner.sources.inspection import inspect_csv


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "é",
        "😀",
        "'",
        "0",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 7))) for _ in range(count)
    ]


def test_export_round_trip(spark, tmp_path):
    received_ts = datetime(2021, 3, 14, 2, 30, 0, 123456)
    texts = [*generate_edge_case_strings(3000), "x" * 50_000, None, ""]
    rows = [(n or None, text, received_ts) for n, text in enumerate(texts)]
    path = str(tmp_path / "new" / "folder")
    write_csv(create_df(spark, DAMAGES.ddl, rows), path)

    empty_as_null = [
        (crash_id, text or None, received_ts) for crash_id, text, received_ts in rows
    ]
    assert_rows(read_export(spark, path, DAMAGES.ddl), empty_as_null)
    assert_rows(open_csv(spark, {"damages": path}).damages, empty_as_null)
    assert_rows(read_export(spark, path, DAMAGES.ddl, keep_empty_text=True), rows)


def test_export_fully_overwrites_previous_export(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=5), str(tmp_path))
    write_csv(create_df(spark, "word string", [("only",)]), str(tmp_path))
    assert collect_rows(read_export(spark, str(tmp_path), "word string")) == [("only",)]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_count_is_written_as_single_line_without_header(spark, tmp_path):
    write_count(spark.range(784).selectExpr("count(*)"), str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("part-*")] == ["count,784\n"]
    assert collect_rows(read_count(spark, str(tmp_path))) == [(784,)]


def test_scan_csv_header_and_schema_inference_options(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ID,NOTE\n1,"a, ""b"""\n2,NA\n3,\n')
    inferred_df = scan_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("ID", "int"), ("NOTE", "string")]
    assert collect_rows(inferred_df) == [(1, 'a, "b"'), (2, "NA"), (3, None)]

    raw_df = scan_csv(spark, str(tmp_path), header=False, infer_types=False)
    assert raw_df.columns == ["_c0", "_c1"] and collect_rows(raw_df)[:2] == [
        ("ID", "NOTE"),
        ("1", 'a, "b"'),
    ]


def test_columns_are_resolved_by_each_file_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("CRASH_ID,CHARGE\n1, 007 \n")
    (tmp_path / "swapped [2].csv").write_text(
        '\N{BYTE ORDER MARK}"Charge", crash_id\r\nNA,2\r\n'
    )
    (tmp_path / "extra.csv.gz").write_bytes(
        gzip.compress(b"Mile.Point,CHARGE,CRASH_ID\n4.5,,NA\n")
    )
    (tmp_path / "header only.csv").write_text("CRASH_ID,CHARGE\n")
    (tmp_path / "nothing.csv").write_text("")

    catalog = open_csv(spark, {"crash_charges": str(tmp_path)})
    charges = catalog["charges"].select("crash_id", "charge", "`mile.point`")
    assert_rows(charges, [(1, " 007 ", None), (2, "NA", None), (None, None, "4.5")])
    assert collect_rows(describe(catalog, [CHARGES])) == [
        ("crash_charges", 3, 3, 2, 4, 10)
    ]

    catalog.create_views([CHARGES], prefix="test_")
    assert collect_rows(spark.sql("SELECT max(crash_id) FROM test_crash_charges")) == [
        (2,)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multiline", [False, True])
def test_files_are_splittable_unless_multiline(spark, tmp_path, multiline, line_end):
    texts = [
        text
        for text in generate_edge_case_strings(3000)
        if multiline or not set(text) & set("\r\n")
    ]
    rows = [
        (a, str(n), b) for n, (a, b) in enumerate(zip([None, *texts], [*texts, None]))
    ]
    for name, file_rows in {"a.csv": rows[::2], "b.csv": rows[1::2]}.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("A", "N", "B.C"), *file_rows]
            )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        result = read_csv_by_name(spark, str(tmp_path), CsvFormat(multiline=multiline))
        assert result.columns == ["a", "n", "b.c"]
        assert (result.rdd.getNumPartitions() > 2) != multiline
        assert_rows(result, rows)


@pytest.mark.parametrize(
    "ending", ["   \n", "1,A,x\r\n", "1,A\rB,x\n", '1,12" PIPE,"first\nsecond",3" X\n']
)
def test_malformed_lines_parse_identically_in_small_and_large_files(
    spark, tmp_path, ending
):
    def read_trailing_rows(n_lines: int) -> list[tuple]:
        path = tmp_path / f"{n_lines}.csv"
        path.write_bytes(
            ("ID,A,B,C\n" + f"0,{'a' * 90},b,c\n" * n_lines + ending).encode()
        )
        return collect_rows(
            read_csv_by_name(spark, str(path), required=["id"]).where("NOT id <=> '0'")
        )

    assert read_trailing_rows(100) == read_trailing_rows(100_000) != []


@pytest.mark.parametrize("lines", [['12" PIPE', "x", '3" POST'], ["x", '12" PIPE']])
def test_unescaped_quotes_do_not_start_multiline_field(spark, tmp_path, lines):
    (tmp_path / "a.csv").write_text("\n".join(["NOTE", *lines]))
    assert_rows(read_csv_by_name(spark, str(tmp_path)), [(line,) for line in lines])


def test_every_file_must_have_required_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text("CRASH_ID,CHARGE\n1,x\n")
    (tmp_path / "misnamed.csv").write_text("CRASH_ID,CHRAGE\n2,y\n")
    with pytest.raises(
        InputError, match="crash_charges lacks .* charge in .*misnamed.csv"
    ):
        open_csv(spark, {"charges": str(tmp_path)}).load(spark, [CHARGES])


def test_row_completeness_uses_source_file_columns(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("CRASH_ID,CHARGE\n1,x\n2,\n")
    (tmp_path / "wider.csv").write_text("CRASH_ID,CHARGE,NOTE\n3,x,y\n4,x,\n")
    (tmp_path / "header only.csv").write_text("CRASH_ID,CHARGE,OTHER\n")
    charges = open_csv(spark, {"charges": str(tmp_path)}, type_all=False).charges
    assert_rows(charges.where(is_complete(charges)).select("crash_id"), [(1,), (3,)])


def test_inspect_infers_types_and_profiles_columns(spark, tmp_path, capsys):
    header = "N,Big,Real,Flag,Day,Time,Text,Gap\n"
    (tmp_path / "a.csv").write_text(
        header + "9,1,1e10,true,2021-03-14,2021-03-14T02:30:00.9,1,\n"
    )
    (tmp_path / "b.csv").write_text(
        header + "010,4294967296,-0.50,false,,2022-01-01,NA,\n"
    )
    assert sorted(collect_rows(inspect_csv(spark, str(tmp_path)))) == [
        (1, "N", "int", 2, 0, "9", "10"),
        (2, "Big", "bigint", 2, 0, "1", "4294967296"),
        (3, "Real", "double", 2, 0, "-0.5", "10000000000"),
        (4, "Flag", "boolean", 2, 0, "false", "true"),
        (5, "Day", "date", 2, 1, "2021-03-14", "2021-03-14"),
        (6, "Time", "timestamp", 2, 0, "2021-03-14 02:30:00", "2022-01-01 00:00:00"),
        (7, "Text", "string", 2, 0, "1", "NA"),
        (8, "Gap", "string", 2, 2, None, None),
    ]
    main(["inspect", str(tmp_path / "b.csv"), "--no-header", "--no-types"])
    assert "|1|_c0|string|2|0|010|N|" in capsys.readouterr().out.replace(" ", "")


def test_headers_are_validated_when_mixed_headers_is_disabled(spark, tmp_path):
    uniform_format = CsvFormat(multiline=False, mixed_headers=False)
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text("A,B\n3,4\n")
    assert_rows(
        read_csv_by_name(spark, str(tmp_path), uniform_format).select("b"),
        [("2",), ("4",)],
    )

    (tmp_path / "c.csv").write_text("B,A\n6,5\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_by_name(spark, str(tmp_path), uniform_format).collect()


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("CRASH_ID,CITATION_NBR\n", "crash_charges lacks the required column charge"),
        ("CRASH_ID,CHARGE,charge\n", "crash_charges: .* charge more than once"),
        ("\n1,x\n", "does not start with a header"),
        ("", "no file with a header"),
        (None, "crash_charges: cannot read"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, tmp_path, content, complaint):
    if content is not None:
        (tmp_path / "charges.csv").write_text(content)
    with pytest.raises(InputError, match=complaint):
        open_csv(spark, {"charges": str(tmp_path / "charges.csv")}).load(
            spark, [CHARGES]
        )


def test_unknown_or_unconfigured_table_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown table 'weather'"):
        open_parquet(spark, {"weather": str(tmp_path)})
    with pytest.raises(InputError, match="no input is configured for crash_charges"):
        Catalog.of(units=spark.range(1)).load(spark, [CHARGES])
