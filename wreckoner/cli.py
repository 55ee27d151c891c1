"""Run the crash report, single queries and streaming jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wreckoner.plans.config import ReportConfig
from wreckoner.plans.report import report_from_extracts, run_report
from wreckoner.registry import STREAM_JOBS, discover_queries
from wreckoner.session import build_session
from wreckoner.sources.csv_files import write_csv
from wreckoner.sources.delivered_files import number_lines, read_text
from wreckoner.sources.inspection import inspect_csv
from wreckoner.sources.scratch import scratch_scope
from wreckoner.sources.versioned import list_superseded_paths
from wreckoner.streaming.counters import AlcoholZipRanking
from wreckoner.streaming.ingest import ExtractIngest


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    spark = build_session()
    with scratch_scope(spark):
        yield spark


def _cmd_report(args: argparse.Namespace) -> None:
    config = ReportConfig.from_file(args.config)
    with _spark_session() as spark:
        run_report(spark, config, args.resume).show(args.show, truncate=False)


def _cmd_extracts(args: argparse.Namespace) -> None:
    with _spark_session() as spark:
        text = read_text(spark.read, args.landing, args.line_end)
        lines = number_lines(text, line_end=args.line_end)
        report_from_extracts(lines, args.output).show(args.show, truncate=False)


def _cmd_inspect(args: argparse.Namespace) -> None:
    with _spark_session() as spark:
        columns = inspect_csv(spark, args.path, not args.no_header, not args.no_types)
        columns.orderBy("position").show(args.show, truncate=40)


def _cmd_list(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    query = discover_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"unknown query {args.name!r}; the list command shows them all"
        )
    if args.store and "store" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} keeps nothing, so it takes no --store")
    with _spark_session() as spark:
        result = query(
            spark, args.data, **({"store": args.store} if args.store else {})
        )
        if args.output:
            write_csv(result, args.output)
        else:
            result.show(args.show, truncate=False)


def _stream(args: argparse.Namespace) -> None:
    job_class = STREAM_JOBS[args.name]
    if args.vehicles and job_class is not AlcoholZipRanking:
        raise ValueError(f"only {AlcoholZipRanking.name} takes --vehicles")
    with _spark_session() as spark:
        job = job_class(spark, args.landing, args.folder, args.max_files)
        if job_class is ExtractIngest:
            job.line_end = args.line_end
        if args.vehicles:
            job.use_vehicles(spark.read.parquet(args.vehicles))
        job.start(args.every).awaitTermination()
        job.result().show(args.show, truncate=False)


def _cmd_superseded(args: argparse.Namespace) -> None:
    for path in list_superseded_paths(build_session(), args.folder):
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wreckoner", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        if handler not in (_cmd_list, _cmd_superseded):
            subparser.add_argument(
                "--show", type=int, default=100, metavar="N", help="rows to print"
            )
        return subparser

    report_parser = add_command(
        "report", _cmd_report, "run the batch report from a JSON configuration"
    )
    report_parser.add_argument("config")
    report_parser.add_argument(
        "--resume", action="store_true", help="keep answers that are complete"
    )

    extracts_parser = add_command(
        "extracts", _cmd_extracts, "run the report on delivered, partly broken files"
    )
    extracts_parser.add_argument(
        "landing", help="folder with a subfolder of CSV files per feed"
    )
    extracts_parser.add_argument("output")

    inspect_parser = add_command(
        "inspect", _cmd_inspect, "show the columns of an unfamiliar CSV input"
    )
    inspect_parser.add_argument("path", help="a CSV file or a folder of them")
    inspect_parser.add_argument(
        "--no-header", action="store_true", help="the first line is data"
    )
    inspect_parser.add_argument(
        "--no-types", action="store_true", help="take all columns as text"
    )

    add_command("list", _cmd_list, "list the queries")

    query_parser = add_command(
        "query", _cmd_query, "run one query over a folder of Parquet tables"
    )
    query_parser.add_argument("name")
    query_parser.add_argument("data")
    query_parser.add_argument("--output", help="write the result to this folder as CSV")
    query_parser.add_argument(
        "--store", help="where a query that keeps a table or model puts it"
    )

    stream_parser = add_command(
        "stream", _stream, "keep a result current as deliveries land"
    )
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "landing", help="folder with a subfolder of deliveries per feed"
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its results and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="files per feed to take in one batch"
    )
    stream_parser.add_argument(
        "--vehicles", help=f"Parquet vehicle table for {AlcoholZipRanking.name}"
    )

    for command_parser in (extracts_parser, stream_parser):
        command_parser.add_argument(
            "--crlf",
            dest="line_end",
            action="store_const",
            const="\r\n",
            default="\n",
            help="only CRLF ends a CSV record, so that fields may hold line feeds",
        )

    superseded_parser = add_command(
        "superseded", _cmd_superseded, "list old table versions that can be removed"
    )
    superseded_parser.add_argument(
        "folder", help="the folder of a stream or of a stored table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()
