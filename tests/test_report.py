"""End-to-end tests for the batch report and the CLI, from CSV inputs to CSV results."""

from __future__ import annotations

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.messy_tables import generate_messy_feeds, generate_messy_lines
from tests.support import (
    assert_rows,
    inject_read_failure,
    collect_rows,
    run_sql,
    write_parquet_tables,
)
from wreckoner.analyses import standard
from wreckoner.analyses.standard import STANDARD_ANALYSES
from wreckoner.cli import main
from wreckoner.plans.answers import COMPLETION_MARKER_FILE, ResultStore
from wreckoner.plans.config import ReportConfig
from wreckoner.plans.report import run_report
from wreckoner.schema import TABLES
from wreckoner.sources.csv_tables import InputError
from wreckoner.statements import load_statement

# CSV does not distinguish empty strings from nulls.
FEEDS = {
    feed: [{name: value for name, value in row.items() if value != ""} for row in rows]
    for feed, rows in generate_messy_feeds(5).items()
}
TWO_WHEELER_ANALYSIS = standard.TwoWheelerCount()


def write_inputs(input_dir: Path, feeds: dict = FEEDS) -> dict[str, str]:
    """Write one CSV file per table, with uppercase headers and reversed column order."""
    for table in TABLES:
        columns = [*reversed(table.types), "remark"]
        with open(
            input_dir / f"{table.feed}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(name.upper() for name in columns)
            for row in feeds[table.feed]:
                writer.writerow({"remark": "x", **row}.get(name) for name in columns)
    return {table.feed: str(input_dir / f"{table.feed}.csv") for table in TABLES}


def get_output_mtimes(config: ReportConfig) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(config.output).glob("*/*")}


@pytest.fixture(scope="module")
def expected(tmp_path_factory) -> list[tuple]:
    data_dir = write_parquet_tables(tmp_path_factory.mktemp("report"), FEEDS)
    return collect_rows(run_sql(load_statement("standard_answers"), data_dir))


@pytest.fixture
def config(tmp_path) -> ReportConfig:
    return ReportConfig(write_inputs(tmp_path), str(tmp_path / "not" / "there"))


def test_report_writes_all_results_and_overwrites_on_rerun(spark, config, expected):
    run_report(spark, config)
    assert_rows(run_report(spark, config), [(*row, 1) for row in expected])

    outputs = {
        p.parent.name: p.read_text() for p in Path(config.output).glob("*/part-*")
    }
    assert set(outputs) == {analysis.name for analysis in STANDARD_ANALYSES}
    hit_and_run_count = next(
        n for name, _, _, n in expected if name == "licensed_hit_and_run_count"
    )
    assert outputs["licensed_hit_and_run_count"] == f"count,{hit_and_run_count}\n"
    assert outputs["top_speeding_makes"].startswith("make,n_units\n")


def test_resume_completes_failed_report(spark, config, expected):
    class FailingAnalysis(standard.InjuryMakes):
        def answer_from(self, selected, positions=False):
            return inject_read_failure(super().answer_from(selected, positions))

    analyses = tuple(
        FailingAnalysis() if a.name == FailingAnalysis.name else a
        for a in STANDARD_ANALYSES
    )
    with pytest.raises(Exception, match="stopped"):
        run_report(spark, replace(config, analyses=analyses, concurrency=1))
    initial_mtimes = get_output_mtimes(config)
    (Path(config.output) / FailingAnalysis.name).mkdir(exist_ok=True)
    (Path(config.output) / FailingAnalysis.name / "part-torn.csv").write_text(
        "make,n_units\nHALF,1\n"
    )
    with pytest.raises(FileNotFoundError, match=FailingAnalysis.name):
        ResultStore(spark, config.output).read()

    completed_names = [analysis.name for analysis in STANDARD_ANALYSES[:5]]
    expected_with_run_no = [
        (*row, 1 if row[0] in completed_names else 2) for row in expected
    ]
    assert_rows(run_report(spark, config, resume=True), expected_with_run_no)
    final_mtimes = get_output_mtimes(config)
    assert initial_mtimes.items() <= final_mtimes.items()

    assert_rows(run_report(spark, config, resume=True), expected_with_run_no)
    assert get_output_mtimes(config) == final_mtimes


def test_resume_reuses_only_valid_results(spark, config, tmp_path):
    def resume_report(*analyses) -> set[tuple]:
        results_df = run_report(spark, replace(config, analyses=analyses), resume=True)
        return set(collect_rows(results_df.select("analysis", "run_no")))

    zips = standard.TopAlcoholZipCodes
    assert resume_report(TWO_WHEELER_ANALYSIS, zips(k=1)) == {
        (TWO_WHEELER_ANALYSIS.name, 1),
        (zips.name, 1),
    }
    assert resume_report(TWO_WHEELER_ANALYSIS, zips(k=2)) == {
        (TWO_WHEELER_ANALYSIS.name, 1),
        (zips.name, 2),
    }

    (
        Path(config.output) / TWO_WHEELER_ANALYSIS.name / COMPLETION_MARKER_FILE
    ).write_text("")
    assert resume_report(TWO_WHEELER_ANALYSIS, zips(k=2)) == {
        (TWO_WHEELER_ANALYSIS.name, 3),
        (zips.name, 2),
    }

    write_inputs(tmp_path, {**FEEDS, "units": FEEDS["units"] * 2})
    assert resume_report(TWO_WHEELER_ANALYSIS, zips(k=2)) == {
        (TWO_WHEELER_ANALYSIS.name, 1),
        (zips.name, 1),
    }


def test_only_empty_fields_make_a_vehicle_incomplete(spark, config, tmp_path):
    complete_row = next(
        row for row in FEEDS["units"] if len(row) == len(TABLES[1].types)
    )
    units = [
        {**complete_row, "crash_id": 1, "veh_make_id": "KEPT", "veh_mod_year": "NA"},
        {**complete_row, "crash_id": 1, "veh_make_id": "DROPPED", "remark": None},
    ]
    persons = [{"crash_id": 1, "prsn_injry_sev_id": "KILLED"}]
    write_inputs(tmp_path, {**FEEDS, "units": units, "persons": persons})
    results_df = run_report(
        spark, replace(config, analyses=(standard.InjuryMakes(1, 5),))
    )
    assert collect_rows(results_df.select("label", "n")) == [("KEPT", 1)]


def test_empty_inputs_return_zero_counts(spark, config, tmp_path):
    write_inputs(tmp_path, {feed: [] for feed in FEEDS})
    assert collect_rows(run_report(spark, config).select("n")) == [(0,)] * 4


@pytest.mark.parametrize("feed", ["charges", "endorsements"])
def test_invalid_input_fails_before_writing_output(spark, config, feed):
    Path(config.inputs[feed]).write_text("UNIT_NBR\n1\n")
    with pytest.raises(
        InputError, match=f"crash_{feed} lacks the required column crash_id"
    ):
        run_report(spark, config)
    with pytest.raises(InputError, match=f"crash_{feed}"):
        run_report(
            spark, replace(config, inputs={**config.inputs, feed: config.output})
        )
    assert not Path(config.output).exists()


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"colour": "red"}, "unknown report setting colour"),
        ({"csv": {"separator": ";"}}, "unknown report setting separator"),
        ({"analyses": {"fastest_cars": {}}}, "unknown analysis"),
        ({"analyses": {"two_wheeler_count": {"k": 1}}}, "no parameter"),
        ({"analyses": {}}, "at least one analysis"),
        ({"input_format": "xml"}, "csv or parquet"),
        ({"inputs": {"units": "u.csv"}}, "no input is configured for crash_persons"),
    ],
)
def test_rejects_invalid_config(config, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        ReportConfig.from_mapping(
            {"inputs": config.inputs, "output": config.output, **change}
        )


def test_report_command(spark, config, tmp_path, expected, capsys):
    settings = {
        "inputs": {"units": config.inputs["units"]},
        "output": config.output,
        "analyses": [TWO_WHEELER_ANALYSIS.name],
    }
    (tmp_path / "report.json").write_text(json.dumps(settings))
    main(["report", str(tmp_path / "report.json")])
    count = next(n for name, _, _, n in expected if name == TWO_WHEELER_ANALYSIS.name)
    assert f"|{count} " in capsys.readouterr().out
    assert [path.name for path in Path(config.output).iterdir()] == [
        TWO_WHEELER_ANALYSIS.name
    ]


def test_extracts_command(spark, tmp_path, messy_dir):
    for file_id, feed, _, text in generate_messy_lines(1):
        (tmp_path / "in" / feed).mkdir(parents=True, exist_ok=True)
        with open(
            tmp_path / "in" / feed / f"{file_id}.csv", "a", encoding="utf-8"
        ) as file:
            file.write(text + "\n")
    main(["extracts", str(tmp_path / "in"), str(tmp_path / "out")])
    results_df = (
        ResultStore(spark, str(tmp_path / "out" / "answers")).read().drop("run_no")
    )
    assert_rows(
        results_df,
        collect_rows(run_sql(load_statement("crash_report_from_extracts"), messy_dir)),
    )


def test_list_and_query_commands(spark, tmp_path, messy_dir, capsys):
    main(["list"])
    assert "two_wheeler_count" in capsys.readouterr().out
    main(["query", "unit_row_totals", messy_dir, "--output", str(tmp_path)])
    assert (
        next(tmp_path.glob("part-*"))
        .read_text()
        .startswith("n_rows,n_identified,n_colored\n")
    )

    with pytest.raises(SystemExit):
        main(["query", "fastest_cars", messy_dir])
    assert "unknown query" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["query", "extract_header_check", str(tmp_path / "nowhere")])
    assert "Path does not exist" in capsys.readouterr().err
