"""Refresh, repair and check a listing warehouse, and run reports."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lotline.catalog import Query, discover_queries
from lotline.plans.landing import AUDIT_SCHEMA
from lotline.plans.staging import DEFAULT_DISTRICT
from lotline.plans.warehouse import Warehouse
from lotline.quality.checks import QualityReport
from lotline.quality.suite import WAREHOUSE_CHECKS, FreshnessLimit, Suite
from lotline.session import build_session, create_small_df
from lotline.sources.deliveries import CsvFormat, resolve_source_files
from lotline.sources.inputs import read_rules_file
from lotline.sources.scratch import releasing_scratch
from lotline.sources.table import TableNotReadyError
from lotline.streaming.loading import start_ingest, start_warehouse_refresh

EXIT_CHECKS_FAILED = 1
EXIT_ERROR = 2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    try:
        return options.run(options)
    except (OSError, PySparkException, TableNotReadyError, ValueError) as error:
        print(f"lotline: {error}", file=sys.stderr)
        return EXIT_ERROR


def _refresh(options: argparse.Namespace) -> int:
    """Load CSV files and bring all models up to date. Failed checks are shown, not fatal."""
    spark = _get_or_create_session()
    rules = read_rules_file(spark, options.rules) if options.rules else None
    files = [
        replace(delivery, snapshot_date=options.snapshot_date)
        for delivery in resolve_source_files(spark, options.files, options.clock)
    ]
    report = _open_warehouse(options).refresh(
        files, options.clock, rules, options.full_refresh
    )
    create_small_df(spark, report.files, AUDIT_SCHEMA).show(
        len(report.files), truncate=False
    )
    _print_check_report(report.quality)
    return 0


def _watch(options: argparse.Namespace) -> int:
    """Load the CSV files that appear in a folder, into the landing table or into all models."""
    warehouse = _open_warehouse(options)
    checkpoint = f"{options.warehouse}/raw/checkpoint"
    if options.all_layers:
        stream = start_warehouse_refresh(
            options.folder, warehouse, checkpoint, every=options.every
        )
    else:
        stream = start_ingest(
            options.folder, warehouse.landing, checkpoint, every=options.every
        )
    stream.awaitTermination()
    return 0


def _backfill(options: argparse.Namespace) -> int:
    """Repair a range of snapshot dates from the landing table."""
    _print_check_report(
        _open_warehouse(options).backfill(
            options.first, options.last, not options.range_only
        )
    )
    return 0


def _withdraw(options: argparse.Namespace) -> int:
    """Take the loads of a period out of all models, and bring back what they had replaced."""
    _open_warehouse(options).withdraw(options.start, options.end)
    return 0


def _publish(options: argparse.Namespace) -> int:
    """Put the warehouse's tables and views into the catalog, and list their SQL names."""
    print(*_open_warehouse(options).publish().values(), sep="\n")
    return 0


def _check(options: argparse.Namespace) -> int:
    """Run the data checks and freshness limits; the exit status is 1 if any fails."""
    suite = Suite(WAREHOUSE_CHECKS, [FreshnessLimit("raw_listings", "ingested_time")])
    report = _open_warehouse(options, suite).run_checks(
        options.clock, options.failing_rows
    )
    _print_check_report(report)
    return 0 if report.passed else EXIT_CHECKS_FAILED


def _query(options: argparse.Namespace) -> int:
    """Run a model or report on a warehouse or on a folder of input tables."""
    query = discover_queries()[options.name]
    arguments = _parse_query_arguments(query, dict(options.set))
    with releasing_scratch():
        result = query(_get_or_create_session(), options.data, **arguments)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=False)
    return 0


def _list(_options: argparse.Namespace) -> int:
    """List the models and reports, with their parameters and defaults."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        for parameter in _get_query_parameters(query):
            print(f"{'':30}{parameter.name}={parameter.default}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        subparser.set_defaults(run=run)
        return subparser

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the warehouse's folder")
    warehouse.add_argument(
        "--grain", choices=("day", "month"), default="day", help="of new tables"
    )
    warehouse.add_argument(
        "--prefix", help="of the layers' SQL names; default: from the folder"
    )
    warehouse.add_argument(
        "--checks", help="a TOML file of checks and freshness limits"
    )
    warehouse.add_argument(
        "--country", help="of all locations; starts the listing fact's star"
    )
    warehouse.add_argument(
        "--keep-unknown", action="store_true", help="land every CSV column"
    )
    warehouse.add_argument(
        "--carry",
        action="append",
        default=[],
        help="an unknown CSV column to keep in the history",
    )
    warehouse.add_argument("--default-district", default=DEFAULT_DISTRICT)
    warehouse.add_argument(
        "--strict", action="store_true", help="stop on an unreadable value"
    )
    warehouse.add_argument(
        "--rename",
        action="append",
        default=[],
        type=_pair,
        metavar="HEADER=FIELD",
        help="read a CSV column as this listing field",
    )
    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--clock", type=_instant, default=datetime.now(UTC), help="default: now"
    )

    refresh = command(_refresh, warehouse, clock)
    refresh.add_argument(
        "files", nargs="?", default=(), help="a CSV file, a folder or a glob"
    )
    refresh.add_argument(
        "--rules", help="district rules as CSV or Parquet; a first run needs them"
    )
    refresh.add_argument(
        "--snapshot-date", type=date.fromisoformat, help="default: the load's day"
    )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="rebuild history and fact"
    )

    watch = command(_watch, warehouse)
    watch.add_argument("folder")
    watch.add_argument(
        "--every", help="such as '5 minutes'; default: stop when all are loaded"
    )
    watch.add_argument(
        "--all-layers", action="store_true", help="update all models per batch"
    )

    backfill = command(_backfill, warehouse)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    backfill.add_argument(
        "--range-only", action="store_true", help="don't merge waiting rows"
    )

    withdraw = command(_withdraw, warehouse)
    withdraw.add_argument(
        "start", type=_instant, help="the first load time to withdraw"
    )
    withdraw.add_argument("end", type=_instant, help="the first load time after those")

    command(_publish, warehouse)

    check = command(_check, warehouse, clock)
    check.add_argument(
        "--failing-rows", help="a new folder for the rows of each failed check"
    )

    query = command(_query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("data", help="a warehouse, or a folder of <table>.parquet")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_pair,
        metavar="PARAMETER=VALUE",
        help="a parameter of the query, such as day=2025-03-31",
    )
    query.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )

    command(_list)
    return parser


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.rpartition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError("expected two parts joined by =")
    return name, value


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """What a query takes besides the session and its input."""
    return list(inspect.signature(query).parameters.values())[2:]


def _parse_query_arguments(query: Query, texts: dict[str, str]) -> dict[str, object]:
    readers = {date: date.fromisoformat, datetime: _instant, bool: json.loads}
    known = {
        p.name: readers.get(p.annotation, p.annotation)
        for p in _get_query_parameters(query)
    }
    if not texts.keys() <= known.keys():
        raise ValueError(
            f"{query.__name__} takes {', '.join(known) or 'no parameters'}"
        )
    return {name: known[name](text) for name, text in texts.items()}


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(
    options: argparse.Namespace, checks: Suite = Suite(WAREHOUSE_CHECKS)
) -> Warehouse:
    keep_unknown = options.keep_unknown or bool(options.carry)
    return Warehouse(
        _get_or_create_session(),
        options.warehouse,
        grain=options.grain,
        csv_format=CsvFormat(renames=dict(options.rename), keep_unknown=keep_unknown),
        carry=options.carry,
        default_district=options.default_district,
        strict=options.strict,
        checks=(
            Suite.read(_get_or_create_session(), options.checks)
            if options.checks
            else checks
        ),
        country=options.country,
        prefix=options.prefix,
    )


def _print_check_report(report: QualityReport) -> None:
    print("no data check failed" if report.passed else "data checks failed")
    for check in report.results.filter("status != 'pass'").collect():
        count = "" if check.failures is None else f" ({check.failures})"
        print(
            f"  {check.check_name} of {check.model}({check.column_name}): {check.status}{count}"
        )
