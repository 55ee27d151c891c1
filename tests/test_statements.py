"""Check that each query with a reference SQL statement matches it on four input datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from tests.messy_tables import generate_messy_feeds, generate_messy_lines
from tests.support import (
    CLUSTER_PLAN_CONF,
    assert_matches_sql,
    get_physical_plan,
    write_parquet_tables,
)
from wreckoner.registry import discover_queries
from wreckoner.session import session_settings
from wreckoner.statements import load_statement, statement_files

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in statement_files()
}

# Physical operators that do not scale to large inputs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)


def assert_scalable_plan(plan: str) -> None:
    assert not UNPARTITIONED_WINDOW.search(plan), plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@contextmanager
def plans_of_stored_tables() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@pytest.fixture(
    scope="module", params=["sample", "messy", "messy-as-on-a-cluster", "empty"]
)
def outcomes(request, spark, data_root, messy_dir, empty_dir, tmp_path_factory):
    """Return the data directory, a (plan, rows) future per query, and the intermediate plans.

    Queries run concurrently for speed.
    """
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    if request.param in data_dirs:
        data_dir, conf = data_dirs[request.param], {}
    else:
        data_dir = write_parquet_tables(
            tmp_path_factory.mktemp("hot"),
            generate_messy_feeds(2),
            generate_messy_lines(2),
        )
        conf = CLUSTER_PLAN_CONF

    def run_query(query):
        result_df = query(spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    with session_settings(spark, conf), plans_of_stored_tables() as intermediate_plans:
        with ThreadPoolExecutor(6) as pool:
            futures = {
                name: pool.submit(run_query, query) for name, query in QUERIES.items()
            }
    return data_dir, futures, intermediate_plans


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures, _ = outcomes
    plan, rows = futures[name].result()
    assert_matches_sql(rows, load_statement(name), data_dir)
    assert_scalable_plan(plan)


def test_intermediate_plans_are_scalable(outcomes):
    *_, intermediate_plans = outcomes
    assert intermediate_plans
    for plan in intermediate_plans:
        assert_scalable_plan(plan)
