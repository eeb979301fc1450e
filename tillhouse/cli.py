"""The command line. It exits with 1 if a check of severity ``error`` failed, and with 2 on a faulty request."""

import argparse
import inspect
import logging
import sys
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.mart_refresh import refresh_mart
from tillhouse.job_index import all_jobs, parameters, parse_arguments
from tillhouse.models.options import REPAIRS, ModelOptions
from tillhouse.models.registry import LAYERS, select_models
from tillhouse.plans.build import build
from tillhouse.plans.warehouse import open_models, open_warehouse
from tillhouse.quality.checks import CHECK_TYPES, ERROR, PASS, WARN
from tillhouse.quality.outcomes import ChecksFailed, raise_on_errors, record_outcomes
from tillhouse.quality.runner import run_checks
from tillhouse.quality.suite import CHECKS, select_checks
from tillhouse.session import build_session
from tillhouse.sources.raw import SourceError
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.seeds import write_missing_sheets
from tillhouse.storage.table import Table, TableNotPublished
from tillhouse.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except ChecksFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    except (AnalysisException, SourceError, TableNotPublished, ValueError) as mistake:
        print("error:", str(mistake).strip().partition("\n")[0], file=sys.stderr)
        return 2
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the warehouse, or some of its models."""
    options = None if args.repair is None else ModelOptions().repairing(*args.repair)
    warehouse = open_warehouse(spark, args.source, args.target, options)
    models = select_models(
        args.select, upstream=args.upstream, downstream=args.downstream
    )
    if args.discard_revisions:
        warehouse.discard_revisions()
    result = build(
        warehouse, models, gate=CHECKS if args.gate else (), resume=args.resume
    )
    for name, model in result.models.items():
        print(f"{name:20}{model.action:10}{model.status if args.gate else ''}")
    result.raise_if_failed()


def _test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the declared data-quality checks."""
    outcomes = run_checks(
        open_models(spark, args.source, args.target),
        select_checks(args.select, args.type),
    )
    if args.target:
        record_outcomes(open_warehouse(spark, args.source, args.target), outcomes)
    counts = Counter(outcome.status for outcome in outcomes)
    print(*outcomes, sep="\n")
    print(", ".join(f"{counts[status]} {status}" for status in (PASS, WARN, ERROR)))
    raise_on_errors(outcomes)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a load of new events to a built warehouse."""
    events = spark.read.schema(SOURCE_SCHEMAS["raw_events"]).parquet(args.events)
    refresh_mart(open_warehouse(spark, args.source, args.target), events, args.name)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a folder of arriving event files."""
    stream = STREAMS[args.name](open_warehouse(spark, args.source, args.target))
    stream.start(args.inbox, args.every, args.max_files).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job by its name."""
    job = all_jobs()[args.job]
    _write_or_show(
        job(spark, args.source, args.target, **parse_arguments(job, args.set)), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the models of a built warehouse with Spark SQL."""
    open_warehouse(spark, args.source, args.target).register_views()
    _write_or_show(spark.sql(args.query), args)


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the hand-kept sheets that the source folder lacks."""
    print("Written:", ", ".join(write_missing_sheets(spark, args.source)) or "nothing")


def _tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a table no longer uses, for a retention policy to expire."""
    table = Table(spark, args.table.rstrip("/"))
    if args.compact:
        table.compact()
    for folder in table.superseded_folders():
        print(folder)


def _list_jobs() -> None:
    for name, job in all_jobs().items():
        print(f"{name}{''.join(f' [{parameter}]' for parameter in parameters(job))}")
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="The sales warehouse of an online shop, on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs and their parameters.")

    def bare_command(action: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        added.add_argument("--master", help="Spark master, unless spark-submit sets it")
        return added

    def command(action: Callable, needs_target: bool) -> argparse.ArgumentParser:
        added = bare_command(action)
        added.add_argument("--source", required=True, help="folder of the raw tables")
        added.add_argument(
            "--target", required=needs_target, help="folder of the warehouse"
        )
        return added

    building = command(_build, needs_target=True)
    testing = command(_test, needs_target=False)
    for selecting in (building, testing):
        selecting.add_argument(
            "--select",
            nargs="+",
            default=LAYERS,
            metavar="NAME",
            help="models or layers",
        )
    building.add_argument(
        "--upstream", action="store_true", help="also build what the selection needs"
    )
    building.add_argument(
        "--downstream", action="store_true", help="also build what needs the selection"
    )
    building.add_argument(
        "--gate",
        action="store_true",
        help="check each model, and skip what depends on a bad one",
    )
    building.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last build finished",
    )
    building.add_argument(
        "--repair",
        nargs="*",
        choices=REPAIRS,
        help="flaws to repair; default: as in the last build",
    )
    building.add_argument(
        "--discard-revisions",
        action="store_true",
        help="forget merged recrawls and reloaded rates",
    )
    testing.add_argument(
        "--type",
        nargs="+",
        default=CHECK_TYPES,
        choices=CHECK_TYPES,
        help="types of check",
    )

    loading = command(_load, needs_target=True)
    loading.add_argument(
        "--events", required=True, help="Parquet files of the new events"
    )
    loading.add_argument(
        "--name", required=True, help="name of the load; a name is applied only once"
    )

    streaming = command(_stream, needs_target=True)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--inbox", required=True, help="folder in which Parquet files of events land"
    )
    streaming.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    streaming.add_argument("--max-files", type=int, help="most files in one batch")

    running = command(_run, needs_target=False)
    querying = command(_sql, needs_target=True)
    running.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the command 'jobs'"
    )
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    querying.add_argument("query")
    for delivering in (running, querying):
        delivering.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        delivering.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print if there is no output folder",
        )

    tidying = bare_command(_tidy)
    tidying.add_argument(
        "table", help="folder of the table, such as /data/warehouse/marts/mart_sales"
    )
    tidying.add_argument(
        "--compact",
        action="store_true",
        help="first merge the small files of many appends",
    )

    command(_seed, needs_target=False)
    return parser
