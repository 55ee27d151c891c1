"""Run the batch report on the configured inputs and write the results as CSV."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wreckoner.analyses.base import Analysis, SelectedFrames
from wreckoner.analyses.facts import FactTables
from wreckoner.analyses.standard import STANDARD_ANALYSES
from wreckoner.linkage.filings import merge_double_filings
from wreckoner.plans.answers import ResultStore, CompletionMarker
from wreckoner.plans.config import ReportConfig
from wreckoner.session import run_concurrently
from wreckoner.sources import files
from wreckoner.sources.catalog import Catalog, open_csv, open_parquet
from wreckoner.sources.extract_store import ExtractStore
from wreckoner.sources.scratch import materialize, temporary_folder
from wreckoner.warehouse.current import deduplicate_records


def run_report(
    spark: SparkSession, config: ReportConfig, resume: bool = False
) -> DataFrame:
    """Run the configured analyses, write the results and return them via :meth:`ResultStore.read`.

    Every required input is opened and its columns are validated before anything is written.

    With ``resume``, results that a previous run completed with the same input files and
    parameters are reused, and only the remaining ones are computed.
    """
    tables = _open_inputs(spark, config)
    result_store = ResultStore(spark, config.output, config.positions)
    input_fingerprint = _input_fingerprint(spark, config)

    def compute_fingerprint(analysis: Analysis) -> str:
        payload = repr(
            (input_fingerprint, vars(analysis), config.positions, config.csv.multiline)
        )
        return hashlib.sha256(payload.encode()).hexdigest()

    markers = {a: result_store.receipt(a) for a in config.analyses} if resume else {}
    completed = {
        a: marker
        for a, marker in markers.items()
        if marker and marker.basis == compute_fingerprint(a)
    }
    pending = [analysis for analysis in config.analyses if analysis not in completed]
    run_no = 1 + max((marker.run_no for marker in completed.values()), default=0)

    with _open_row_selector(
        spark, tables, pending, in_place=config.input_format == "parquet"
    ) as select_rows:

        def write_result(analysis: Analysis) -> None:
            result_store.store(
                analysis,
                select_rows(analysis),
                CompletionMarker(run_no, compute_fingerprint(analysis)),
            )

        run_concurrently(spark, write_result, pending, config.concurrency)
    return result_store.read(config.analyses)


def report_from_extracts(
    lines_df: DataFrame,
    output_dir: str,
    analyses: Sequence[Analysis] = STANDARD_ANALYSES,
) -> DataFrame:
    """Run the report on raw extracts, skipping invalid files and lines instead of failing.

    Loaded and quarantined lines are written to ``extracts`` under ``output_dir``, and results to
    ``answers``. Both overwrite the output of any previous run.
    """
    spark = lines_df.sparkSession
    extract_store = ExtractStore(
        spark, files.join(output_dir, "extracts"), dict(lines_df.dtypes)["file_id"]
    )
    extract_store.replace(lines_df)
    result_store = ResultStore(spark, files.join(output_dir, "answers"))
    return _write_results(
        extract_store.catalog(), analyses, result_store, in_place=True
    )


def report_on_current_records(
    tables: Catalog, output_dir: str, analyses: Sequence[Analysis] = STANDARD_ANALYSES
) -> DataFrame:
    """Run the report on the latest record for each vehicle and person.

    The standard report also counts duplicate and superseded rows, so comparing the two shows their
    effect on each result. Rows with an incomplete key are retained and deduplicated by content.
    """
    current_tables = Catalog(
        lambda t: deduplicate_records(tables[t], t) if t.key else tables[t]
    )
    result_store = ResultStore(tables.units.sparkSession, output_dir)
    return _write_results(current_tables, analyses, result_store, in_place=False)


def report_on_deduplicated_crashes(
    tables: Catalog, output_dir: str, analyses: Sequence[Analysis] = STANDARD_ANALYSES
) -> DataFrame:
    """Run the report with duplicate crash filings merged, counting each vehicle and person once."""
    result_store = ResultStore(tables.units.sparkSession, output_dir)
    with temporary_folder(result_store.spark, "filings") as temp_dir:
        return _write_results(
            merge_double_filings(tables, temp_dir),
            analyses,
            result_store,
            in_place=False,
        )


def _write_results(
    tables: Catalog,
    analyses: Sequence[Analysis],
    result_store: ResultStore,
    in_place: bool,
) -> DataFrame:
    with _open_row_selector(
        result_store.spark, tables, analyses, in_place
    ) as select_rows:
        run_concurrently(
            result_store.spark,
            lambda a: result_store.store(a, select_rows(a)),
            analyses,
        )
    return result_store.read(analyses)


def _open_inputs(spark: SparkSession, config: ReportConfig) -> Catalog:
    if config.input_format == "csv":
        tables = open_csv(spark, config.inputs, config.csv, type_all=False)
    else:
        tables = open_parquet(spark, config.inputs)
    return tables.load(spark, config.tables)


def _input_fingerprint(spark: SparkSession, config: ReportConfig) -> str:
    """Fingerprint the input files by path, size and modification time, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(list(config.paths.values()))
    digest = files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{config.paths} {digest[0]}"


@contextmanager
def _open_row_selector(
    spark: SparkSession, tables: Catalog, analyses: Sequence[Analysis], in_place: bool
) -> Iterator[Callable[[Analysis], SelectedFrames]]:
    """Yield a function that selects an analysis's input rows, valid until the context exits.

    Parquet tables can be read ``in_place``. Tables that are expensive to scan, such as CSV, are
    materialized once as fact tables, from which each analysis reads only the columns it needs.
    """
    if in_place:
        yield lambda analysis: analysis.select(tables)
        return
    facts = FactTables(tables, analyses)
    with temporary_folder(spark, "report-facts") as temp_dir:
        materialized_facts = Catalog(
            lambda table: materialize(facts.of(table), temp_dir)
        )
        materialized_facts.load(spark, facts.tables)
        yield lambda analysis: facts.select(analysis, materialized_facts)
