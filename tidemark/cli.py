"""Command-line interface. A scheduler calls ``poll`` and ``refresh``; ``run`` executes a single job or report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.jobs.common import open_warehouse
from tidemark.jobs.compaction import MAX_ROWS_PER_FILE, compact_results
from tidemark.jobs.fetch import poll_service
from tidemark.jobs.poll import service_poll_load
from tidemark.jobs.refresh import DEFAULT_JOBS, JOBS, RefreshRunner
from tidemark.jobs.rollback import roll_back
from tidemark.jobs.serving import warehouse_dashboard
from tidemark.plans.dashboard import PANELS
from tidemark.registry import discover_entry_points
from tidemark.session import build_session
from tidemark.sources.listings import validate_landed_listings
from tidemark.sources.service import HttpApiClient
from tidemark.sources.tables import SITE_RESOURCES
from tidemark.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    options.command(options)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, entry_point in discover_entry_points().items():
        print(f"{name:32}{inspect.getdoc(entry_point).splitlines()[0]}")


def _cmd_poll(options: argparse.Namespace) -> None:
    warehouse = open_warehouse(build_session(), options.warehouse)
    service = HttpApiClient(options.base_url, options.requests_per_second)
    poll_service(
        warehouse,
        service,
        options.data_dir,
        options.load_ts,
        options.resources,
        options.instalments,
    )


def _cmd_poll_load(options: argparse.Namespace) -> None:
    service = HttpApiClient(options.base_url, options.requests_per_second)
    _write_or_show(
        service_poll_load(
            build_session(), None, options.warehouse, service, options.instalments
        ),
        options,
    )


def _cmd_refresh(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    warehouse.publish(options.catalog_prefix)
    RefreshRunner(
        warehouse, options.data_dir, options.seed_file, options.incremental
    ).run(options.jobs)


def _cmd_run(options: argparse.Namespace) -> None:
    entry_point = discover_entry_points()[options.name]
    parameters = inspect.signature(entry_point).parameters
    kwargs = {"as_of": _utc_today()} if "as_of" in parameters else {}
    for flag, name, value in (
        ("--warehouse", "location", options.warehouse),
        ("--as-of", "as_of", options.as_of),
    ):
        if value is not None and name not in parameters:
            raise SystemExit(f"{options.name} has no use for {flag}")
        kwargs |= {} if value is None else {name: value}
    if options.warehouse and "restore_to" in parameters:
        raise SystemExit(
            "To roll a warehouse back, use the rollback command, which asks for the instant"
        )
    _write_or_show(entry_point(build_session(), options.data_dir, **kwargs), options)


def _cmd_dashboard(options: argparse.Namespace) -> None:
    _write_or_show(
        warehouse_dashboard(
            build_session(), None, options.warehouse, options.panels, options.as_of
        ),
        options,
    )


def _cmd_publish(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    catalog = warehouse.publish(options.catalog_prefix)
    if options.sql:
        _write_or_show(warehouse.spark.sql(options.sql), options)
    else:
        print(*map(catalog.view_name, warehouse.tables()), sep="\n")


def _cmd_rollback(options: argparse.Namespace) -> None:
    roll_back(open_warehouse(build_session(), options.warehouse), options.to)


def _cmd_compact(options: argparse.Namespace) -> None:
    compact_results(
        open_warehouse(build_session(), options.warehouse), options.max_rows
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _cmd_check_listings(options: argparse.Namespace) -> None:
    records = validate_landed_listings(build_session(), options.folder, options.strict)
    records.groupBy("load_ts", "problem").count().orderBy(
        F.desc("load_ts"), "problem"
    ).show(truncate=False)


def _cmd_unused(options: argparse.Namespace) -> None:
    for folder in Warehouse(build_session(), options.warehouse).unused_folders():
        print(folder)


def _utc_today() -> date:
    return datetime.now(UTC).date()


def _parse_utc_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Bathing-water monitoring on Spark"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", _cmd_list, "name every job and report")
    unused = add_command(
        "unused", _cmd_unused, "list the folders of superseded table versions"
    )
    poll_load = add_command(
        "poll-load",
        _cmd_poll_load,
        "fetch profiles and results straight into the warehouse",
    )

    poll = add_command(
        "poll", _cmd_poll, "fetch one load from the service into the data folder"
    )
    poll.add_argument(
        "--load-ts",
        required=True,
        type=_parse_utc_timestamp,
        help="the run's time; repeat it to resume",
    )
    poll.add_argument(
        "--resources", nargs="+", choices=SITE_RESOURCES, default=SITE_RESOURCES
    )

    refresh = add_command(
        "refresh", _cmd_refresh, "bring the warehouse up to date with the data folder"
    )
    refresh.add_argument("--jobs", nargs="+", choices=JOBS, default=DEFAULT_JOBS)
    refresh.add_argument(
        "--seed-file",
        help="CSV file of municipalities, instead of the data folder's table",
    )
    refresh.add_argument(
        "--incremental",
        action="store_true",
        help="extend the fact instead of rebuilding it",
    )

    run = add_command(
        "run",
        _cmd_run,
        "run one job or report over the warehouse, or without one over the data folder",
    )
    run.add_argument("name", choices=discover_entry_points(), metavar="NAME")
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to report on, by default today",
    )

    dashboard = add_command(
        "dashboard", _cmd_dashboard, "the dashboard's panels, from the stored tables"
    )
    dashboard.add_argument("--panels", nargs="+", choices=PANELS, default=PANELS)
    dashboard.add_argument("--as-of", type=date.fromisoformat, default=_utc_today())

    publish = add_command(
        "publish", _cmd_publish, "give the stored tables their names in the catalog"
    )
    publish.add_argument("--sql", help="a query to run over these names")

    rollback = add_command(
        "rollback", _cmd_rollback, "undo every profile and result load after an instant"
    )
    rollback.add_argument("--to", required=True, type=_parse_utc_timestamp)

    compact = add_command(
        "compact", _cmd_compact, "rewrite the stored results into a few files per year"
    )
    compact.add_argument("--max-rows", type=int, default=MAX_ROWS_PER_FILE)

    listings = add_command(
        "check-listings",
        _cmd_check_listings,
        "count the listed sites that lack an id, newest load first",
    )
    listings.add_argument(
        "folder", help="listing responses that were landed as JSON lines"
    )
    listings.add_argument(
        "--strict", action="store_true", help="fail at the first such site, and name it"
    )

    for subparser in (poll, poll_load):
        subparser.add_argument("--base-url", required=True)
        subparser.add_argument(
            "--requests-per-second",
            type=float,
            default=HttpApiClient.requests_per_second,
        )
        subparser.add_argument(
            "--instalments",
            type=int,
            default=10,
            help="land the replies in this many steps",
        )
    for subparser in (poll, refresh, run):
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
    for subparser in (
        poll,
        poll_load,
        refresh,
        run,
        dashboard,
        publish,
        rollback,
        compact,
        unused,
    ):
        subparser.add_argument(
            "--warehouse",
            required=subparser is not run,
            help="the warehouse's location",
        )
    for subparser in (refresh, publish):
        subparser.add_argument(
            "--catalog-prefix",
            help="prefix of the schemas in the catalog, by default the last one used",
        )
    for subparser in (poll_load, run, dashboard, publish):
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
    return parser
