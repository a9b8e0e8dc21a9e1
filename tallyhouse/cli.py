"""Create, load, refresh and query a warehouse, or run a single job, from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.date_dimension import load_calendar
from tallyhouse.plans.modes import Mode, load
from tallyhouse.plans.parking import reload_rejected
from tallyhouse.plans.refreshing import REFRESH_FUNCTIONS, refresh_table
from tallyhouse.plans.resync import resync
from tallyhouse.plans.sharing import publish_views
from tallyhouse.plans.weekly import load_pending_batches
from tallyhouse.quality.integrity import (
    count_constraint_violations,
    summarise_rejections,
)
from tallyhouse.reports.yearly import register_views
from tallyhouse.sales import CALENDAR_START_DATE
from tallyhouse.schema.warehouse import WAREHOUSE_TABLES
from tallyhouse.session import build_session
from tallyhouse.sources import Source
from tallyhouse.sources.database import Database
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.naming import Naming
from tallyhouse.sources.table_files import TableFileSource
from tallyhouse.storage.warehouse import Warehouse

_POSITIONAL_ARG_HELP = {
    "source": "a folder of extracts, a JDBC URL, or with --names a folder of plain tables",
    "database": "a name for the database of views",
    "extracts": "a folder of extracts",
    "warehouse": "the warehouse's folder",
    "query": "a Spark SQL query",
    "job": "a name that the command 'jobs' lists",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _create(options: argparse.Namespace) -> None:
    """Create the warehouse's missing tables."""
    Warehouse(build_session(), options.warehouse).create_tables(options.reset)


def _load(options: argparse.Namespace) -> None:
    """Load the warehouse and count what became of the staged lines."""
    run = load(
        _open_source(options),
        Warehouse(build_session(), options.warehouse, strict=options.strict),
        options.mode,
        options.from_date,
        reload_sales=options.reload_sales,
        calendar_file=options.calendar_file,
    )
    print(f"Sales from {run.start_date} on:")
    run.outcomes.groupBy("outcome").count().show()


def _weekly(options: argparse.Namespace) -> None:
    """Load each weekly batch that the run log lacks, and print the log."""
    log = load_pending_batches(
        Extracts(build_session(), options.extracts), _open_existing_warehouse(options)
    )
    _write_output(log.orderBy("batch_no"))


def _refresh(options: argparse.Namespace) -> None:
    """Refresh names and master data, and add the days of a calendar file."""
    source = _open_source(options)
    warehouse = _open_existing_warehouse(options)
    if options.calendar_file:
        load_calendar(warehouse, options.calendar_file)
    for name in options.table or REFRESH_FUNCTIONS:
        counts = (
            refresh_table(source, warehouse, name).groupBy("outcome").count().collect()
        )
        print(
            f"{name}:",
            ", ".join(f"{rows} {outcome}" for outcome, rows in sorted(counts)),
        )


def _retry(options: argparse.Namespace) -> None:
    """Load the quarantined sales again, after a refresh or a longer calendar."""
    reload_rejected(_open_source(options), _open_existing_warehouse(options)).groupBy(
        "outcome"
    ).count().show()


def _resync(options: argparse.Namespace) -> None:
    """Bring every dimension and fact in line with the source, deleting rows too."""
    changes = resync(
        _open_source(options), _open_existing_warehouse(options), options.calendar_file
    )
    _write_output(changes.groupBy("table_name", "change_type").count())


def _compact(options: argparse.Namespace) -> None:
    """Empty staging and lay the facts out by market."""
    compact(_open_existing_warehouse(options))


def _publish(options: argparse.Namespace) -> None:
    """Create permanent views that other sessions can query."""
    publish_views(_open_existing_warehouse(options), options.database)


def _sql(options: argparse.Namespace) -> None:
    """Query the warehouse's tables and report views."""
    warehouse = _open_existing_warehouse(options)
    register_views(warehouse, options.pascal_case)
    _write_output(warehouse.spark.sql(options.query), options.output)


def _verify(options: argparse.Namespace) -> None:
    """Sum up the quarantines, and fail if stored rows break a constraint."""
    warehouse = _open_existing_warehouse(options)
    for table, reason, rows, first_id in sorted(
        summarise_rejections(warehouse).collect()
    ):
        print(f"{table}: {rows} rejected as {reason}, first id {first_id}")
    if (
        broken := count_constraint_violations(warehouse)
        .filter("violations > 0")
        .collect()
    ):
        raise SystemExit(
            "\n".join(f"{table}: {rows} break {rule}" for table, rule, rows in broken)
        )


def _unused(options: argparse.Namespace) -> None:
    """List the folders and files that the warehouse's tables no longer use."""
    warehouse = _open_existing_warehouse(options)
    for table in WAREHOUSE_TABLES:
        for path in warehouse[table].unused_folders():
            print(path)


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of extracts."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"there is no job named {options.job}")
    _write_output(job(build_session(), options.extracts), options.output)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _open_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), options.warehouse)
    warehouse.require_sales()
    return warehouse


def _open_source(options: argparse.Namespace) -> Source:
    spark = build_session()
    naming = Naming(**_load_settings(options.names))
    if options.source.startswith("jdbc:"):
        properties = {
            name: str(value)
            for name, value in _load_settings(options.connection).items()
        }
        return Database(spark, options.source, properties, naming, options.readers)
    if options.names:
        return TableFileSource(spark, options.source, naming)
    return Extracts(spark, options.source)


def _load_settings(path: str | None) -> dict:
    return json.loads(Path(path).read_text("utf-8")) if path else {}


def _write_output(rows: DataFrame, output: str | None = None) -> None:
    """Write all rows as Parquet, or print them separated by tabs, one partition at a time."""
    if output:
        rows.write.parquet(output)
        return
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*["" if value is None else value for value in row], sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in positionals:
            subparser.add_argument(name, help=_POSITIONAL_ARG_HELP[name])
        return subparser

    create = add(_create, "warehouse")
    create.add_argument(
        "--reset", action="store_true", help="also empty the existing tables"
    )

    loading = add(_load, "source", "warehouse")
    modes = [mode.value for mode in Mode]
    loading.add_argument(
        "--mode", type=str.lower, choices=modes, default=Mode.INCREMENTAL.value
    )
    loading.add_argument(
        "--from-date", type=date.fromisoformat, default=CALENDAR_START_DATE
    )
    loading.add_argument(
        "--reload-sales", action="store_true", help="all sales from that date on"
    )
    loading.add_argument(
        "--strict", action="store_true", help="refuse a table with a rejected row"
    )

    commands_on_source = (_refresh, _resync, _retry)
    refresh, repair, retry = (
        add(command, "source", "warehouse") for command in commands_on_source
    )
    refresh.add_argument(
        "--table", action="append", choices=REFRESH_FUNCTIONS, help="only this one"
    )
    for command in (loading, refresh, repair):
        command.add_argument("--calendar-file", required=command is repair)
    for command in (loading, refresh, repair, retry):
        command.add_argument(
            "--names", help="JSON file of the source's 'tables' and 'columns'"
        )
        command.add_argument(
            "--connection", help="JSON file of JDBC options, such as the user"
        )
        command.add_argument(
            "--readers", type=int, default=8, help="parallel JDBC connections"
        )
    add(_weekly, "extracts", "warehouse")

    sql = add(_sql, "warehouse", "query")
    sql.add_argument(
        "--pascal-case", action="store_true", help="names as in FactSales.SalePrice"
    )
    for command in (sql, add(_run, "job", "extracts")):
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    add(_publish, "warehouse", "database")
    add(_compact, "warehouse")
    add(_verify, "warehouse")
    add(_unused, "warehouse")
    add(_jobs)
    return parser
