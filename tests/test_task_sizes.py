"""Check that larger inputs increase task count rather than task size. All data is synthetic."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    CLUSTER_PLAN_CONF,
    assert_rows,
    create_catalog,
    create_crash_df,
    get_physical_plan,
)
from tests.test_statements import plans_of_stored_tables
from wreckoner.analyses import evidence, standard
from wreckoner.models.property_categories import assign_categories, discover_categories
from wreckoner.operators.sizing import TASK_BYTES_SETTING, estimate_task_count
from wreckoner.quality.audits import audit_duplicates
from wreckoner.schema import DAMAGES
from wreckoner.session import session_settings
from wreckoner.sources.inspection import inspect_csv


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    with session_settings(spark, {**CLUSTER_PLAN_CONF, TASK_BYTES_SETTING: "2560"}):
        yield


def max_shuffle_partitions(column: str, plans: list[str]) -> int:
    """Return the largest explicit partition count among shuffles whose first key is ``column``."""
    shuffle_pattern = rf"hashpartitioning\({column}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    return max(map(int, re.findall(shuffle_pattern, "".join(plans))), default=1)


def test_task_count_scales_with_data_size(spark):
    assert [estimate_task_count(spark.range(n), "256") for n in (0, 10, 11, 5000)] == [
        1,
        1,
        2,
        500,
    ]
    assert estimate_task_count(spark.range(4), "2560 * id") == 6


def test_audit_trail_joins_analyses_separately_and_bounds_crashes_per_task(
    spark, tmp_path
):
    zips = standard.TopAlcoholZipCodes()
    styles = standard.TopEthnicityPerBodyStyle()
    person = {
        "drvr_zip": "11111",
        "prsn_alc_rslt_id": "Positive",
        "prsn_ethnicity_id": "A",
    }

    def count_tasks(n: int) -> int:
        units = [*range(n), *[0, None] * n]
        feeds = {
            "units": [
                {"crash_id": crash_id, "veh_body_styl_id": "VAN"} for crash_id in units
            ],
            "persons": [{"crash_id": crash_id, **person} for crash_id in range(n)],
        }
        with plans_of_stored_tables() as plans:
            audit_df = evidence.write_audit_trail(
                create_catalog(spark, feeds), str(tmp_path), [zips, styles]
            )
        answers = [(zips.name, "11111", None), (styles.name, "VAN", "A")]
        assert_rows(
            audit_df,
            [(*row, c, units.count(c), 2 * n) for row in answers for c in range(n)],
        )
        assert max(plan.count("Left keys [1]: [crash_id") for plan in plans) == 1
        return max_shuffle_partitions("crash_id", plans)

    assert count_tasks(30) == 3 * count_tasks(10)


def test_phrase_partitions_scale_with_match_count(spark):
    def count_tasks(n: int) -> int:
        names = [f"FENCE {letter * 6}" for letter in "ABDGHIJK"[:n]]
        damages_df = create_crash_df(
            spark, DAMAGES, [{"damaged_property": name} for name in names] * 2
        )
        categories = discover_categories(damages_df, same_above=0.9)
        with plans_of_stored_tables() as plans:
            result_df = assign_categories(damages_df, categories)
        actual_df = result_df.select("damaged_property", "category", "similarity")
        assert_rows(actual_df, [(name, name, 1.0) for name in names] * 2)
        return max_shuffle_partitions("phrase", plans)

    assert count_tasks(8) > 2 * count_tasks(4)


def test_bootstrap_bounds_crashes_per_task(spark):
    ranking = standard.TopStateWithoutFemales()

    def count_tasks(n: int) -> list[int]:
        persons = [
            {"crash_id": crash_id, "drvr_lic_state_id": "A"} for crash_id in range(n)
        ]
        with plans_of_stored_tables() as plans:
            result_df = evidence.bootstrap_ranking_stability(
                create_catalog(spark, {"persons": persons}), [ranking]
            )
        assert_rows(result_df, [(ranking.name, "A", n, n**0.5, 1.0)])
        return [
            max_shuffle_partitions("crash_id", plans),
            max_shuffle_partitions("analysis", plans),
        ]

    assert count_tasks(100) == [2 * count for count in count_tasks(50)]


def test_csv_inspection_processes_one_arrow_batch_at_a_time(spark, tmp_path):
    numbers = [n * 7 % 100 for n in range(1, 101)]
    lines = [f"{n + 5},{f'w{n}' if n else ''},{n or 'NA'}" for n in numbers]
    (tmp_path / "input.csv").write_text("\n".join(["A,B,C", *lines]))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        result_df = inspect_csv(spark, str(tmp_path))
        assert not re.search(r"Keys .*\btext#|min\(text#", get_physical_plan(result_df))
        assert_rows(
            result_df,
            [
                (1, "A", "int", 100, 0, "5", "104"),
                (2, "B", "string", 100, 1, "w1", "w99"),
                (3, "C", "string", 100, 0, "1", "NA"),
            ],
        )


def test_duplicate_audit_task_count_scales_with_row_count_and_width(spark):
    def count_tasks(n: int, length: int) -> int:
        rows = [
            {"crash_id": crash_id, "damaged_property": "x" * length}
            for crash_id in range(n)
        ]
        result_df = audit_duplicates(
            create_catalog(spark, {"damages": rows * 2}), [DAMAGES]
        )
        plan = get_physical_plan(result_df)
        assert_rows(result_df, [(DAMAGES.name, 2 * n, n, n, None, None)])
        return max_shuffle_partitions("crash_id", [plan])

    assert count_tasks(48, 16) == count_tasks(16, 336) == 3 * count_tasks(16, 16)
