"""The command line: `python -m lawledger COMMAND`, or `spark-submit lawledger/__main__.py COMMAND`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import SparkSession

from lawledger.catalog import reports
from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.functions.dates import riyadh_today
from lawledger.functions.keys import OBJECT_KEY_COLUMN, is_key_of_date
from lawledger.history.overwritten import build_update_log
from lawledger.plans.backfill import backfill_effective_dates
from lawledger.plans.collect import collect_pages, scan_raw_folder
from lawledger.plans.compact import compact_tables, import_bucketed_history
from lawledger.plans.daily import run_days
from lawledger.plans.extract import extract_laws, find_laws_by_name
from lawledger.plans.load import is_source_registered, load_pages, register_source
from lawledger.plans.reflag import correct_change_flags
from lawledger.plans.refresh import (
    export_register,
    export_register_after_loads,
    export_violations,
    publish_dashboard,
    refresh_after_loads,
    refresh_star_schema,
    validate_star_schema,
)
from lawledger.plans.repair import PARENT_TABLES, repair_history
from lawledger.session import build_session
from lawledger.sources.raw_folder import (
    reconcile_inventory,
    write_inventory,
    write_raw_folder,
)
from lawledger.sources.schemas import LAW_BUCKETED_TABLES, HISTORY_SCHEMAS, SCHEMAS
from lawledger.sources.scratch import scratch_scope
from lawledger.sources.tables import LAW_BUCKETS, open_tables
from lawledger.sources.warehouse import Merged, Warehouse
from lawledger.streaming import fetches, history, pages
from lawledger.streaming.chain import run_pipeline
from lawledger.streaming.runner import Feed

STREAMS = {
    "ingest": fetches.start_ingest,
    "crawl-health": fetches.start_crawl_health,
    "page-changes": pages.start_page_changes,
    "current-versions": history.start_current_versions,
    "change-facts": history.start_change_facts,
}


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse, empty or from an existing history, and register the publisher."""
    n_buckets = args.buckets or (
        open_tables(spark, args.history).n_buckets if args.history else LAW_BUCKETS
    )
    warehouse = Warehouse(spark, args.warehouse, n_buckets)
    if args.history and args.in_place:
        warehouse.adopt(args.history, HISTORY_SCHEMAS)
    elif args.history:
        import_bucketed_history(warehouse, args.history)
    register_source(warehouse, args.source)


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the text of every listed law page and write the run log."""
    done = collect_pages(
        Warehouse(spark, args.warehouse),
        open_tables(spark, args.crawl),
        args.date,
        _portal_from_args(args),
    )
    print(
        f"{done.n_urls} addresses, {done.n_failed} failed, {done.n_objects} stored; log in {done.log_folder}"
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the pending raw pages into the history."""
    warehouse = _open_target_warehouse(spark, args)
    if args.raw_folder:
        inventory = spark.read.parquet(args.inventory) if args.inventory else None
        objects = scan_raw_folder(warehouse, args.raw_folder, args.date, inventory)
    else:
        objects = open_tables(spark, args.raw_tables or args.warehouse).of_dates(
            "bronze_objects", _days(args)
        )
    _print_merge_counts(load_pages(warehouse, objects, args.date, args.source).written)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the star schema and the dashboard's register up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.changes_only:
        _print_merge_counts(refresh_after_loads(warehouse))
        export_register_after_loads(warehouse)
    else:
        _print_merge_counts(refresh_star_schema(warehouse))
        export_register(warehouse)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the stored effective dates by today's rules, and the star schema with them."""
    objects = open_tables(spark, args.raw_tables or args.warehouse)["bronze_objects"]
    _print_merge_counts(
        backfill_effective_dates(Warehouse(spark, args.warehouse), objects).written
    )


def reflag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the links' wrong content hashes and change flags, and the change facts with them."""
    _print_merge_counts(correct_change_flags(Warehouse(spark, args.warehouse)).written)


def updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the values of the history that were overwritten since their table was last compacted."""
    log = build_update_log(open_tables(spark, args.warehouse))
    log.orderBy("table_name", "row_id", "update_number", "column_name").show(
        args.show, truncate=False
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the star schema and write the offenders to quality_violations. The exit status is 1 if there are any."""
    warehouse = Warehouse(spark, args.warehouse)
    checks = validate_star_schema(warehouse)
    warehouse.tables["star_row_counts"].orderBy("table_name").show(truncate=False)
    checks.orderBy("check_name").show(truncate=False)
    return 0 if export_violations(warehouse).isEmpty() else 1


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dashboard's data sets by those of the star schema as it is."""
    counts = publish_dashboard(Warehouse(spark, args.warehouse))
    counts.groupBy("data_set").sum("n").orderBy("data_set").show(truncate=False)


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the history without its repeated rows and orphans to a new warehouse."""
    given = open_tables(spark, args.warehouse)
    target = Warehouse(spark, args.target, given.n_buckets)
    target.adopt(args.warehouse, HISTORY_SCHEMAS.keys() - PARENT_TABLES.keys())
    actions = repair_history(given, target)
    compact_tables(target, LAW_BUCKETED_TABLES)
    actions.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show(truncate=False)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the whole history of some laws to a new warehouse."""
    _print_merge_counts(_run_extract(args, Warehouse(spark, args.target)))


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, load and refresh, day by day."""
    crawl = open_tables(spark, args.crawl)
    for day in run_days(
        _open_target_warehouse(spark, args),
        crawl,
        _days(args),
        _portal_from_args(args),
        args.catch_up,
    ):
        print(", ".join(f"{name}={value}" for name, value in vars(day).items()))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream, from where it last stopped."""
    feed = Feed(args.feed, args.files_per_batch, args.interval)
    if args.name == "chain":
        run_pipeline(
            _open_target_warehouse(spark, args),
            feed,
            args.source,
            args.last_date_complete,
        )
    elif args.name == "load":
        pages.start_load(
            _open_target_warehouse(spark, args), feed, args.source
        ).awaitTermination()
    else:
        STREAMS[args.name](Warehouse(spark, args.warehouse), feed).awaitTermination()


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw store out as a folder tree of text files."""
    objects = open_tables(spark, args.warehouse).of_dates("bronze_objects", _days(args))
    chosen = (
        objects.where(is_key_of_date(OBJECT_KEY_COLUMN, args.date))
        if args.date
        else objects
    )
    print(f"{write_raw_folder(chosen, args.folder)} files written")
    if args.inventory:
        write_inventory(chosen, args.inventory)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add the page files that an inventory lacks to it. The exit status is 1 if a listed page has lost its file."""
    drift = reconcile_inventory(spark, args.inventory, args.folder, args.date)
    drift.groupBy("problem").count().orderBy("problem").show()
    lost = drift.where("problem = 'lost'")
    lost.orderBy(OBJECT_KEY_COLUMN).show(args.show, truncate=False)
    return 0 if lost.isEmpty() else 1


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the updates and small parts of some tables into few files, and list the folders no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    compact_tables(warehouse, args.tables)
    print(*warehouse.unused_parts(), sep="\n")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a report on a warehouse or a folder of tables, or write it to a new folder."""
    function = reports()[args.name]
    path = args.warehouse
    if args.law:
        chosen = Warehouse.trial(spark)
        _run_extract(args, chosen)
        path = chosen.root.uri
    rows = function(spark, path, **_parse_options(function, args.set))
    if args.output:
        rows.write.save(args.output, args.format, header=True)
    else:
        rows.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, function in reports().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        return args.run(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lawledger", description="A versioned archive of Arabic regulations."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable,
        dated: bool = False,
        sourced: bool = False,
        place: tuple[str, str] = ("warehouse", "the folder that holds the tables"),
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(place[0], help=place[1])
        if dated:
            options.add_argument(
                "--date",
                type=_date,
                help="YYYY-MM-DD or 'today' in Riyadh; default: all dates",
            )
        if sourced:
            options.add_argument(
                "--source", default=DEFAULT_PORTAL.name, help="the publisher's name"
            )
        return options

    options = command(init, sourced=True)
    options.add_argument(
        "--history", help="a folder with the history tables as NAME.parquet"
    )
    options.add_argument(
        "--in-place",
        action="store_true",
        help="read that history where it is, and do not file it",
    )
    options.add_argument(
        "--buckets",
        type=int,
        help=f"the number of law buckets, best a prime; default: {LAW_BUCKETS}",
    )
    for run in (collect, daily):
        options = command(run, dated=True, sourced=True)
        options.add_argument(
            "crawl", help="a folder with listing_pages.parquet and law_pages.parquet"
        )
        options.add_argument("--base-url", default=DEFAULT_PORTAL.base_url)
        options.add_argument(
            "--law-path",
            default=DEFAULT_PORTAL.law_path,
            help="what marks a link to a law",
        )
        if run is daily:
            options.add_argument(
                "--catch-up",
                action="store_true",
                help="only unfinished days and late fetches",
            )

    options = command(load, dated=True, sourced=True)
    options.add_argument(
        "--inventory", help="Parquet with the key of each file below --raw-folder"
    )
    raw_store = options.add_mutually_exclusive_group()
    raw_store.add_argument(
        "--raw-tables",
        help="read bronze_objects from this folder instead of the warehouse",
    )
    raw_store.add_argument(
        "--raw-folder",
        help="read DATE/DOCUMENT/raw.txt files below this folder instead",
    )
    command(refresh).add_argument(
        "--changes-only",
        action="store_true",
        help="only what has changed since last time",
    )
    command(backfill).add_argument(
        "--raw-tables",
        help="read bronze_objects from this folder instead of the warehouse",
    )
    command(reflag)
    command(updates).add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    command(validate)
    command(publish)
    command(repair).add_argument("target", help="the folder of the new warehouse")
    options = command(extract)
    options.add_argument("target", help="the folder of the new warehouse")
    options.add_argument(
        "--law",
        action="append",
        required=True,
        help="a law's id or whole title; may be repeated",
    )

    options = command(stream, sourced=True)
    options.add_argument("name", choices=["chain", "load", *STREAMS])
    options.add_argument(
        "feed",
        help="the folder in which the files arrive under NAME.parquet, or a warehouse",
    )
    options.add_argument(
        "--last-date-complete",
        action="store_true",
        help="chain: load the newest date as well",
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--interval", help="keep running with this trigger interval, such as '1 minute'"
    )

    options = command(export, dated=True)
    options.add_argument("folder")
    options.add_argument(
        "--inventory", help="a Parquet folder to which the written keys are added"
    )
    options = command(
        reconcile,
        dated=True,
        place=("folder", "the root of the DATE/DOCUMENT/raw.txt files"),
    )
    options.add_argument(
        "inventory",
        help="a Parquet folder of their keys, which is started if it does not exist",
    )
    options.add_argument(
        "--show", type=int, default=20, help="how many lost pages to print"
    )
    command(compact).add_argument(
        "tables", nargs="*", choices=list(SCHEMAS), metavar="table"
    )

    options = command(report)
    options.add_argument(
        "name",
        choices=list(reports()),
        metavar="name",
        help="one of `lawledger reports`",
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter; commas separate a list's items",
    )
    options.add_argument(
        "--law",
        action="append",
        help="see only the history of this id or title; may be repeated",
    )
    options.add_argument("--output", help="a folder that does not exist yet")
    options.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json", "orc")
    )
    options.add_argument(
        "--show", type=int, default=20, help="how many rows to print without --output"
    )
    commands.add_parser("reports", help="List the reports.").set_defaults(run=None)
    return parser


def _parse_options(function: Callable, assignments: list[str]) -> dict:
    """Read NAME=VALUE texts by the types of the function's parameters."""
    readers = {
        int: int,
        float: float,
        str: str,
        date: _date,
        date | None: _date,
        Sequence[str]: lambda text: text.split(","),
        Sequence[date]: lambda text: [_date(item) for item in text.split(",")],
    }
    known = {
        name: readers[kind]
        for name, kind in get_type_hints(function).items()
        if kind in readers
    }
    given = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := given.keys() - known.keys():
        raise SystemExit(
            f"{function.__name__} has no {', '.join(unknown)}; it has: {', '.join(known) or 'none'}"
        )
    return {name: known[name](text) for name, text in given.items()}


def _date(text: str) -> date:
    return riyadh_today() if text == "today" else date.fromisoformat(text)


def _days(args: argparse.Namespace) -> list[date] | None:
    return [args.date] if args.date else None


def _open_target_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not is_source_registered(warehouse, args.source):
        raise SystemExit(
            f"{args.source!r} is not a registered source; pass --source, or add it with init --source"
        )
    return warehouse


def _run_extract(args: argparse.Namespace, target: Warehouse) -> dict[str, Merged]:
    tables = open_tables(target.spark, args.warehouse)
    try:
        laws = find_laws_by_name(tables, args.law)
    except LookupError as error:
        raise SystemExit(error) from None
    return extract_laws(tables, laws, target)


def _portal_from_args(args: argparse.Namespace) -> Portal:
    return Portal(args.source, args.base_url, args.law_path)


def _print_merge_counts(written: dict[str, Merged]) -> None:
    for name, merged in sorted(written.items()):
        print(f"{name}: {merged.inserted} inserted, {merged.updated} updated")
