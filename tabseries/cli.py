"""Command-line interface for running jobs and managing a price store."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabseries.operators.frequencies import value_counts
from tabseries.plans.catalog import JOBS
from tabseries.session import build_session
from tabseries.sources.listing import MAX_FILE_BYTES
from tabseries.sources.snapshots import read_snapshot_files
from tabseries.sources.tables import read_parquet
from tabseries.store.prices import PriceStore
from tabseries.streaming.downloads import ScheduledLoad
from tabseries.streaming.snapshots import SnapshotStream

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tabseries").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs with their descriptions and options."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        for option, default in _get_job_options(name).items():
            print(f"    {option}={json.dumps(default)}")


def run_job(arguments: argparse.Namespace) -> None:
    """Run a job on a folder of tables."""
    options = dict(arguments.options)
    unknown_options = sorted(options.keys() - _get_job_options(arguments.job).keys())
    if unknown_options:
        raise ValueError(f"{arguments.job} has no option {', '.join(unknown_options)}")
    _write_or_show(
        JOBS[arguments.job](_get_session(arguments), arguments.data, **options),
        arguments,
    )


def bootstrap(arguments: argparse.Namespace) -> None:
    """Initialize a price store from scratch using a Parquet table of daily rows."""
    spark = _get_session(arguments)
    history_df = read_parquet(spark, arguments.history, "coin_data")
    PriceStore(spark, arguments.store).bootstrap(history_df)


def ingest(arguments: argparse.Namespace) -> None:
    """Load snapshots into a price store."""
    store = PriceStore(_get_session(arguments), arguments.store)
    if arguments.downloads:
        _print_status_counts(
            store.load_folder(arguments.downloads, arguments.max_file_bytes)
        )
    else:
        print(
            f"refreshed {store.ingest(_read_snapshots(arguments)).count()} coin-months"
        )


def backfill(arguments: argparse.Namespace) -> None:
    """Backfill the days missing from a price store within a date range."""
    store = PriceStore(_get_session(arguments), arguments.store)
    coins = arguments.coins or store.months()
    _print_status_counts(
        store.backfill(
            _read_snapshots(arguments), coins, arguments.start, arguments.end
        )
    )


def follow(arguments: argparse.Namespace) -> None:
    """Incrementally load the downloads or Parquet snapshot files added since the last run."""
    store = PriceStore(_get_session(arguments), arguments.store)
    trigger_args = arguments.files_per_batch, arguments.interval
    if not arguments.downloads:
        SnapshotStream(store.spark, arguments.snapshots, *trigger_args).load_into(
            store
        ).awaitTermination()
    elif arguments.interval:
        raise ValueError("--interval goes with --snapshots only")
    else:
        loader = ScheduledLoad(
            store,
            arguments.downloads,
            max_file_bytes=arguments.max_file_bytes,
            files_per_batch=arguments.files_per_batch,
        )
        _print_status_counts(loader.run())


def query(arguments: argparse.Namespace) -> None:
    """Run a SQL query against a price store's coin_daily and coin_monthly tables."""
    _write_or_show(
        PriceStore(_get_session(arguments), arguments.store).sql(arguments.sql),
        arguments,
    )


def compact(arguments: argparse.Namespace) -> None:
    """Compact a price store's inserts and updates into its monthly partitions for faster reads."""
    PriceStore(_get_session(arguments), arguments.store).compact()


def _write_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(arguments.rows, truncate=40)


def _print_status_counts(report_df: DataFrame) -> None:
    for status, count in sorted(value_counts(report_df, ["status"]).collect()):
        print(f"{status}: {count}")


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _read_snapshots(arguments: argparse.Namespace) -> DataFrame:
    spark = _get_session(arguments)
    if arguments.downloads:
        return read_snapshot_files(spark, arguments.downloads, arguments.max_file_bytes)
    return read_parquet(spark, arguments.snapshots, "coin_snapshots")


def _get_job_options(job_name: str) -> dict[str, Any]:
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabseries", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, requires_store: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        if requires_store:
            sub.add_argument("--store", required=True, help="folder of the price store")
        return sub

    def add_snapshot_source_args(sub: argparse.ArgumentParser) -> None:
        source_group = sub.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--snapshots", help="Parquet table of snapshots")
        source_group.add_argument(
            "--downloads", help="folder of COIN_YYYY-MM-DD.json files"
        )
        sub.add_argument(
            "--max-file-bytes",
            type=int,
            default=MAX_FILE_BYTES,
            help="quarantine larger downloads without reading them",
        )

    def add_output_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--result", help="write the result here as Parquet instead of showing it"
        )
        sub.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("list", list_jobs, requires_store=False)

    sub = add_command("run", run_job, requires_store=False)
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument("--data", required=True, help="folder that holds the input tables")
    add_output_args(sub)
    sub.add_argument(
        "--set",
        dest="options",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job; the value is JSON or plain text",
    )

    sub = add_command("bootstrap", bootstrap)
    sub.add_argument("--history", required=True, help="Parquet table of daily rows")

    add_snapshot_source_args(add_command("ingest", ingest))

    sub = add_command("backfill", backfill)
    add_snapshot_source_args(sub)
    sub.add_argument("--start", required=True, metavar="YYYY-MM-DD")
    sub.add_argument("--end", required=True, metavar="YYYY-MM-DD")
    sub.add_argument("--coins", nargs="+", help="by default, all coins of the store")

    sub = add_command("follow", follow)
    add_snapshot_source_args(sub)
    sub.add_argument(
        "--files-per-batch", type=int, help="save progress after about this many"
    )
    sub.add_argument(
        "--interval", help="keep running and look this often, e.g. '10 minutes'"
    )

    sub = add_command("query", query)
    sub.add_argument("sql", metavar="SQL")
    add_output_args(sub)

    add_command("compact", compact)
    return parser
