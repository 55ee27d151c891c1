"""Test streaming jobs against brute-force results, with out-of-order data and replayed batches."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.messy_tables import generate_messy_feeds, generate_messy_lines
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_crash_df,
    create_crash_table,
    collect_rows,
    run_sql,
)
from wreckoner.cli import main
from wreckoner.functions import predicates as P
from wreckoner.schema import CHARGES, PERSON_KEY, PERSONS, UNITS, get_table
from wreckoner.session import session_settings
from wreckoner.sources import versioned
from wreckoner.statements import load_statement
from wreckoner.streaming import counters
from wreckoner.streaming.charges import DistinctCharges
from wreckoner.streaming.ingest import ExtractIngest
from wreckoner.streaming.job import StreamJob
from wreckoner.streaming.leads import HitAndRunMatches
from wreckoner.streaming.report import LiveReport

FEEDS = generate_messy_feeds(1)


@pytest.fixture
def new_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 1)
    return lambda job_cls: job_cls(
        spark, str(tmp_path / "landing"), str(tmp_path / "job")
    )


def write_landing_files(job: StreamJob, **feeds: list[dict]) -> None:
    for feed, rows in feeds.items():
        feed_dir = Path(job.landing, feed)
        feed_dir.mkdir(parents=True, exist_ok=True)
        filename = f"{len(list(feed_dir.iterdir()))}.parquet"
        pq.write_table(create_crash_table(get_table(feed), rows), feed_dir / filename)


def ingest_feeds(job: StreamJob, **feeds: list[dict]) -> None:
    write_landing_files(job, **feeds)
    job.catch_up()


def force_last_batch_replay(job: StreamJob) -> None:
    """Replay the last batch, simulating a worst-case failure between its writes and its commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.catch_up()
    assert (commits_dir / str(last_batch_id)).exists()


def ingest_in_three_batches(job: StreamJob, *feeds: str) -> None:
    for batch_index in (2, 0, 1):
        ingest_feeds(job, **{feed: FEEDS[feed][batch_index::3] for feed in feeds})
        if batch_index == 0:
            force_last_batch_replay(job)


def test_live_report_matches_batch_report(new_job, messy_dir):
    job = new_job(LiveReport)
    ingest_in_three_batches(job, "persons", "units", "charges", "damages")
    assert_matches_sql(job.result(), load_statement("standard_answers"), messy_dir)


def test_live_report_retracts_invalidated_results(new_job):
    def collect_answers() -> dict:
        return {
            name: (label, n)
            for name, label, _, n in collect_rows(job.result())
            if n or label
        }

    car = {"veh_body_styl_id": "VAN", "veh_make_id": "M", "veh_lic_state_id": "S"}
    severe_damage = {"veh_dmag_scl_1_id": "DAMAGED 5", "veh_dmag_scl_2_id": "DAMAGED 6"}
    valid_license = {"drvr_lic_type_id": "DRIVER LICENSE", "drvr_lic_cls_id": "NA"}
    job = new_job(LiveReport)
    ingest_feeds(
        job,
        units=[
            {"crash_id": 1, **car, "veh_color_id": "ZINC"},
            {"crash_id": 2, **severe_damage, "fin_resp_type_id": "INSURANCE"},
        ],
        persons=[
            {"crash_id": 1, **valid_license, "prsn_gndr_id": "FEMALE"},
            {"crash_id": 3, "drvr_lic_state_id": "Northland"},
        ],
        charges=[{"crash_id": 1, "charge": "speed"}],
    )
    assert collect_answers() == {
        "top_speeding_makes": ("M", 1),
        "severe_insured_no_property_damage": (None, 1),
        "top_state_without_females": ("Northland", 1),
        "top_ethnicity_per_body_style": ("VAN", 0),
    }

    # Crash 1 receives no new rows, but its vehicle color drops out of the top ten.
    ingest_feeds(
        job,
        units=[{"crash_id": 4, **car, "veh_color_id": f"C{n}"} for n in range(10)],
        persons=[{"crash_id": 3, "prsn_gndr_id": "FEMALE"}],
        damages=[{"crash_id": 2}],
    )
    assert collect_answers() == {"top_ethnicity_per_body_style": ("VAN", 0)}


def test_alerts_are_raised_updated_and_retracted(new_job):
    def ingest_deaths(*records: tuple) -> list[tuple]:
        male = {"prsn_gndr_id": "MALE", "prsn_injry_sev_id": "KILLED"}
        ingest_feeds(
            job, persons=[{**male, "crash_id": c, "death_cnt": n} for c, n in records]
        )
        return sorted(collect_rows(job.result()), key=str)

    job = new_job(counters.MaleDeathAlerts)
    assert ingest_deaths((1, 2), (None, 2), (2, None)) == []
    assert ingest_deaths((1, 1), (None, 1), (2, 2)) == [(1, 3, 2), (None, 3, 2)]
    force_last_batch_replay(job)
    assert ingest_deaths((1, -1), (None, None)) == [(None, 3, 3)]


def test_daily_counts(new_job):
    daily_counts = defaultdict(lambda: [0, 0, 0, 0])
    for row in FEEDS["units"]:
        crash_ts = row.get("crash_ts")
        counts = daily_counts[crash_ts and crash_ts.date()]
        if crash_ts and row["received_ts"] - crash_ts > timedelta(days=30):
            counts[3] += 1
        else:
            counts[0] += 1
            counts[1] += "MOTORCYCLE" in row.get("veh_body_styl_id", "")
            counts[2] += row.get("veh_hnr_fl") == "Y"

    job = new_job(counters.DailyUnitCounts)
    ingest_in_three_batches(job, "units")
    assert_rows(job.result(), [(day, *counts) for day, counts in daily_counts.items()])


def test_charges_are_deduplicated_across_batches(new_job):
    cols = [name for name in CHARGES.types if name != "received_ts"]
    job = new_job(DistinctCharges)
    ingest_in_three_batches(job, "charges")
    ingest_feeds(job, charges=FEEDS["charges"])
    assert_rows(
        job.result(),
        {tuple(row.get(name) for name in cols) for row in FEEDS["charges"]},
    )


def test_hit_and_run_matches(new_job, either_route):
    drivers = [
        row
        for row in FEEDS["persons"]
        if row.get("prsn_type_id") in P.DRIVER_ROLES
        and row.get("drvr_lic_type_id") in P.VALID_LICENSE_TYPES
        and row.get("drvr_lic_cls_id") not in (None, *P.INVALID_LICENSE_CLASSES)
    ]
    expected = [
        (
            unit["crash_id"],
            unit.get("unit_nbr"),
            person.get("unit_nbr"),
            person.get("prsn_nbr"),
            unit.get("unit_nbr", "none") == person.get("unit_nbr"),
        )
        for unit in FEEDS["units"]
        for person in drivers
        if unit.get("veh_hnr_fl") == "Y"
        and unit.get("crash_id", "none") == person.get("crash_id")
        and abs(unit["received_ts"] - person["received_ts"]) <= timedelta(days=30)
    ]

    job = new_job(HitAndRunMatches)
    batch_boundaries = [
        datetime.min,
        datetime(2021, 3, 20),
        datetime(2022, 11, 20),
        datetime.max,
    ]
    for start, end in zip(batch_boundaries, batch_boundaries[1:]):
        feeds = {
            f: [r for r in FEEDS[f] if start <= r["received_ts"] < end] for f in FEEDS
        }
        ingest_feeds(job, units=feeds["units"], persons=feeds["persons"])
    force_last_batch_replay(job)
    assert_rows(job.result(), expected)


def test_newly_skewed_crash_is_salted_and_late_rows_still_match(
    new_job, as_on_a_cluster
):
    def make_unit(crash_id: int, day: int) -> dict:
        return {
            "crash_id": crash_id,
            "veh_hnr_fl": "Y",
            "received_ts": datetime(2021, 1, day),
        }

    valid_license = {"drvr_lic_type_id": "DRIVER LICENSE", "drvr_lic_cls_id": "CLASS C"}
    driver = {
        "crash_id": 1,
        "prsn_type_id": "DRIVER",
        "received_ts": datetime(2021, 1, 20),
    }
    job = new_job(HitAndRunMatches)
    ingest_feeds(
        job,
        units=[make_unit(1, 20), make_unit(2, 20)],
        persons=[driver | valid_license],
    )
    # With only four partitions, all four salt buckets of a crash can hash to the same partition.
    with session_settings(job.spark, {"spark.sql.shuffle.partitions": "16"}):
        ingest_feeds(
            job,
            units=[make_unit(1, 21) | {"unit_nbr": number} for number in range(200)],
        )
    ingest_feeds(job, units=[make_unit(1, 1)])

    part_files = Path(job.folder, "matches", "v00000001").glob("part-*")
    assert max(pq.read_metadata(file).num_rows for file in part_files) < 100
    assert job.result().count() == 202


def test_alcohol_zip_ranking(spark, new_job, messy_dir):
    job = new_job(counters.AlcoholZipRanking)
    with pytest.raises(ValueError, match="vehicle table"):
        job.catch_up()
    job.use_vehicles(create_crash_df(spark, UNITS, FEEDS["units"]))
    ingest_in_three_batches(job, "persons")

    counts = collect_rows(run_sql(load_statement("alcohol_pairs_by_zip"), messy_dir))
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    assert_rows(
        job.result(), [(*row, rank) for rank, row in enumerate(sorted_counts, 1)]
    )


def test_current_injury_counts(new_job):
    reports = defaultdict(list)
    for row in FEEDS["persons"]:
        if set(PERSON_KEY) <= set(row):
            labels = (
                row.get("prsn_injry_sev_id", ""),
                row.get("drvr_lic_state_id", ""),
            )
            reports[tuple(row[name] for name in PERSON_KEY)].append(
                (row["received_ts"], *labels)
            )
    counts = Counter(
        (state or None, sev or None) for _, sev, state in map(max, reports.values())
    )

    job = new_job(counters.CurrentInjuryCounts)
    ingest_in_three_batches(job, "persons")
    assert_rows(job.result(), [(*group, n) for group, n in counts.items()])


def test_landing_files_are_ingested_exactly_once(new_job, messy_dir):
    job = new_job(ExtractIngest)
    lines = generate_messy_lines(1)
    assert collect_rows(job.result()) == []
    for batch_index in range(2):
        for file_id, feed, _, text in lines:
            if file_id % 2 == batch_index:
                Path(job.landing, feed).mkdir(parents=True, exist_ok=True)
                with open(
                    Path(job.landing, feed, f"{file_id}.csv"), "a", encoding="utf-8"
                ) as file:
                    file.write(text + "\n")
        job.catch_up()
    force_last_batch_replay(job)

    def get_expected_rows(name: str, *columns: str) -> list[tuple]:
        return collect_rows(
            run_sql(load_statement(name), messy_dir).select(list(columns))
        )

    cols = ["feed", "line_text", "reason"]
    assert_rows(
        job.store.quarantined().select(cols),
        get_expected_rows("extract_quarantine", *cols),
    )
    persons_df = job.store.accepted(PERSONS).select(*PERSONS.required)
    assert_rows(
        persons_df, get_expected_rows("extract_persons_load", *PERSONS.required)
    )
    totals_df = job.result().selectExpr(
        "feed", "n_files + n_accepted_lines + n_rejected_lines"
    )
    assert_rows(totals_df, Counter(feed for _, feed, _, _ in lines).items())


def test_stream_command_respects_max_files_per_batch(spark, new_job, capsys):
    job = new_job(counters.DailyUnitCounts)
    for _ in range(2):
        write_landing_files(
            job, units=[{"crash_ts": datetime(2022, 5, 30), "veh_hnr_fl": "Y"}]
        )
    main(["stream", job.name, job.landing, job.folder, "--max-files", "1"])
    assert "|2022-05-30|2 " in capsys.readouterr().out
    assert len(list(Path(job.folder, "days").glob("v*"))) == 2


def test_running_job_ingests_new_files_and_preserves_session_conf(spark, new_job):
    original_conf = dict(spark.conf.getAll)
    job = new_job(counters.DailyUnitCounts)
    query = job.start(every="100 milliseconds")
    try:
        create_crash_df(spark, UNITS, [{}]).coalesce(1).write.parquet(
            f"{job.landing}/units/first"
        )
        query.processAllAvailable()
        assert collect_rows(job.result()) == [(None, 1, 0, 0, 0)]
    finally:
        query.stop()
    assert dict(spark.conf.getAll) == original_conf


def test_custom_line_separator_allows_embedded_newlines(new_job):
    job = new_job(ExtractIngest)
    job.line_end = "\r\n"
    Path(job.landing, "charges").mkdir(parents=True)
    Path(job.landing, "charges", "a.csv").write_bytes(
        b'CRASH_ID,CHARGE\r\n1,"a\nb"\r\n2,c\r\n'
    )
    job.catch_up()
    assert collect_rows(job.result()) == [("charges", 1, 0, 2, 0)]
    assert_rows(job.store.accepted(CHARGES).select("charge"), [("a\nb",), ("c",)])
