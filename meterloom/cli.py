"""Command-line interface: ``python -m meterloom COMMAND --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.jobs.ingest import FailedRuns, Targets, ingest_job
from meterloom.jobs.report import build_usage_report
from meterloom.jobs.top_lists import top_entities_job
from meterloom.plans import (
    estimates,
    exports,
    history,
    ingestion,
    periods,
    replies,
    usage,
)
from meterloom.schemas import ENTITY_SCHEMA
from meterloom.session import build_session
from meterloom.sources.http import MAX_IN_FLIGHT, HttpPost, require_credential
from meterloom.sources.requests import ListRequest, create_runs_for_spaces
from meterloom.sources.tables import read_files
from meterloom.sources.transports import LiveTransport, RecordedTransport, Transport
from meterloom.streaming.replies import ingest_stream, quarantine_stream
from meterloom.streaming.runner import read_landed

# Read the credential from the environment, since CLI arguments appear in process lists and logs.
CREDENTIAL_ENV_VAR = "METERLOOM_CREDENTIAL"

# Maximum cell width and rows per page for printed tables. The header repeats on each page.
_CELL_WIDTH, _PAGE_ROWS = 72, 1000


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in (ingestion, replies, exports, periods, history, usage, estimates)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(f"meterloom {args.command}", args.local_cores)


def _build_request(args: argparse.Namespace) -> ListRequest:
    return ListRequest(args.entity_table, args.limit, args.direction, args.anchor_day)


def _resolve_schema(args: argparse.Namespace) -> str | None:
    return None if args.schema == "infer" else args.schema


def _load_service_inputs(args: argparse.Namespace) -> tuple[DataFrame, Transport, str]:
    """Return the runs, transport and credential configured for a command."""
    credential = require_credential(
        os.environ.get(CREDENTIAL_ENV_VAR), CREDENTIAL_ENV_VAR
    )
    spark = _create_session(args)
    if args.runs:
        runs = read_files(spark, args.runs, "scheduled_runs")
    else:
        runs = create_runs_for_spaces(spark, args.space)
    if args.url:
        transport = LiveTransport(
            HttpPost(args.url, args.header), max_in_flight=args.max_in_flight
        )
    else:
        transport = RecordedTransport(read_files(spark, args.recorded, "api_replies"))
    return runs, transport, credential


def _format_cell(value: object) -> str:
    text = "NULL" if value is None else " ".join(str(value).splitlines())
    return text if len(text) <= _CELL_WIDTH else text[: _CELL_WIDTH - 3] + "..."


def _write_output(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
        return
    display_df = df if args.rows is None else df.limit(args.rows)
    # Print page by page to avoid collecting the full result on the driver.
    for page in batched(display_df.toLocalIterator(), _PAGE_ROWS):
        lines = [df.columns, *([_format_cell(value) for value in row] for row in page)]
        widths = [max(map(len, column)) for column in zip(*lines)]
        for line in lines:
            print(" | ".join(map(str.ljust, line, widths)).rstrip())


def _ingest(args: argparse.Namespace) -> int:
    """Fetch, flatten and store the top entities of each run. Without targets, a dry run."""
    targets = Targets(
        args.csv, args.table, args.raw, args.quarantine, args.location, args.format
    )
    report = ingest_job(
        *_load_service_inputs(args),
        targets,
        _build_request(args),
        _resolve_schema(args),
        args.strict,
    )
    outcomes = report.groupBy("exit_code", "outcome").agg(
        F.count("*"), F.sum("row_count")
    )
    totals = sorted(outcomes.collect())
    for _, outcome, run_count, row_count in totals:
        print(f"{outcome}: {run_count} run(s), {row_count} row(s)")
    return max((total.exit_code for total in totals), default=0)


def _report(args: argparse.Namespace) -> int:
    """Show the period and top entities of each space's newest run."""
    report = build_usage_report(
        *_load_service_inputs(args),
        _build_request(args),
        _resolve_schema(args),
        explain_failures=True,
    )
    _write_output(report.orderBy("space_id", "entity_index"), args)
    return 0 if report.filter(F.col("failure").isNotNull()).isEmpty() else 1


def _top(args: argparse.Namespace) -> int:
    """Compute this period's top lists from usage facts and append them to a table."""
    facts = read_files(_create_session(args), args.facts, "usage_facts")
    job_args = (args.run_time, _build_request(args), args.space)
    table = top_entities_job(facts, args.table, *job_args, table_location=args.location)
    print(f"Table {args.table} now holds {table.count()} row(s).")
    return 0


def _stream(args: argparse.Namespace) -> int:
    """Append the replies that have landed since the last run to a flat table."""
    spark = _create_session(args)
    responses = read_landed(spark, args.landing, "responses")
    checkpoint = args.checkpoint
    queries = [
        ingest_stream(
            responses, args.schema, args.output, f"{checkpoint}/rows", args.interval
        ),
        quarantine_stream(
            responses, args.quarantine, f"{checkpoint}/quarantine", args.interval
        ),
    ]
    while not all([query.awaitTermination(1) for query in queries]):
        pass
    return 0


def _query(args: argparse.Namespace) -> int:
    """Run a named query over the tables of a data folder."""
    _write_output(
        discover_queries()[args.name](_create_session(args), args.data_dir), args
    )
    return 0


def _list(args: argparse.Namespace) -> int:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query)}")
    return 0


def _add_list_options(parser: argparse.ArgumentParser) -> None:
    defaults, add = ListRequest(), parser.add_argument
    add(
        "--entity-table",
        default=defaults.entity_table,
        help="the kind of entity to list",
    )
    add("--limit", type=int, default=defaults.limit, help="entities per list")
    add(
        "--direction",
        choices=("desc", "asc"),
        default=defaults.direction,
        help="order by usage",
    )
    add(
        "--anchor-day",
        type=int,
        default=defaults.anchor_day,
        help="first day of a billing period",
    )


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    parser.epilog = f"The credential is read from {CREDENTIAL_ENV_VAR}."
    runs_group = parser.add_mutually_exclusive_group(required=True)
    runs_group.add_argument("--runs", help="Parquet table of scheduled runs")
    runs_group.add_argument(
        "--space", action="append", help="run now for this space; may be repeated"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="address of the usage service")
    source_group.add_argument(
        "--recorded", help="Parquet table of logged replies to answer from"
    )
    add = parser.add_argument
    add(
        "--header",
        default="Authorization",
        help="the header that carries the credential",
    )
    add(
        "--max-in-flight", type=int, default=MAX_IN_FLIGHT, help="requests sent at once"
    )
    add("--schema", default=ENTITY_SCHEMA, help="an entity's fields as DDL, or 'infer'")
    _add_list_options(parser)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, help="without --output, print only so many rows"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterloom", description="Usage collection on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    _add_service_options(ingest)
    ingest.add_argument("--csv", help="folder of the CSV export, which is replaced")
    ingest.add_argument("--table", help="table to append to")
    ingest.add_argument(
        "--location", help="folder of that table, if it is not in the warehouse"
    )
    ingest.add_argument("--format", default="parquet", help="format of that table")
    ingest.add_argument("--raw", help="folder of the archive of raw replies")
    ingest.add_argument("--quarantine", help="folder for the failed runs")
    ingest.add_argument(
        "--strict", action="store_true", help="load nothing if any run failed"
    )

    report = add_command("report", _report)
    _add_service_options(report)
    _add_output_options(report)

    top = add_command("top", _top)
    top.add_argument("--facts", required=True, help="Parquet table of usage facts")
    top.add_argument("--table", required=True, help="table to append to")
    top.add_argument(
        "--location", help="folder of that table, if it is not in the warehouse"
    )
    top.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time; now by default"
    )
    top.add_argument("--space", help="only this space")
    _add_list_options(top)

    stream = add_command("stream", _stream)
    stream.add_argument(
        "--landing", required=True, help="folder in which responses land"
    )
    stream.add_argument("--output", required=True, help="folder of the flat table")
    stream.add_argument(
        "--quarantine", required=True, help="folder for invalid responses"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for the progress"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream.add_argument(
        "--schema", default=ENTITY_SCHEMA, help="an entity's fields as DDL"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder with the input tables")
    _add_output_options(query)

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if it or any of its runs failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    try:
        return args.run(args)
    except (ValueError, OSError, FailedRuns, PySparkException, Py4JJavaError) as error:
        print(f"meterloom {args.command} failed: {error}", file=sys.stderr)
        return 1
