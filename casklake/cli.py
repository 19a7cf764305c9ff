"""The command line. ``casklake --help`` lists the commands."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casklake.catalog import QUERIES
from casklake.maintenance.compaction import DEFAULT_ROWS_PER_FILE
from casklake.maintenance.fact import backfill_temperatures, compact_fact
from casklake.maintenance.weekly import update_lake
from casklake.plans import cleansing
from casklake.plans.build import (
    FACT_LAYOUTS,
    build_lake,
    summarize_month_partitions,
    export_by_month,
)
from casklake.plans.lake import IF_EXISTS_MODES, Lake
from casklake.plans.staging import Staging
from casklake.profiling import exact
from casklake.quality import checks
from casklake.quality.quarantine import quarantine_lines
from casklake.schemas import FACT
from casklake.session import start_session
from casklake.sources import feeds, text_files
from casklake.sources.scratch import materialize
from casklake.streaming.fact_load import FactLoad

# The positional arguments of the commands.
_ARGUMENTS = {
    "sales": "headerless sales CSV file or folder",
    "holidays": "holiday JSON file or folder",
    "weather": "folder of monthly weather CSV files",
    "deliveries": "Parquet file or folder of weekly deliveries",
    "files": "CSV file or folder with a header",
    "root": "root folder of the lake",
    "staging": "folder of staging tables",
    "target": "folder to write to",
    "statement": "SQL over items, vendors, counties, stores, time and liquor_sales",
}

_PROFILES = {
    "columns": exact.column_summary,
    "contents": exact.column_contents,
    "numeric": exact.numeric_summary,
    "values": exact.value_counts,
}


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read, cleanse and check the three sources, and publish the star schema."""
    options = {
        name: getattr(args, name)
        for name in ("files", "if_exists", "strict", "fact_layout", "quarantine_path")
    }
    sources = args.sales, args.holidays, args.weather
    return build_lake(
        spark, *sources, args.root, rules=_rules(spark, args), **options
    ).summary()


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge weekly deliveries into a lake that has an updatable fact."""
    holidays = cleansing.cleanse_holidays(feeds.read_holidays(spark, args.holidays))
    deliveries = feeds.read_deliveries(spark, args.deliveries)
    return update_lake(
        Lake(spark, args.root),
        deliveries,
        holidays,
        _load_weather(spark, args),
        _rules(spark, args),
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Put newly measured temperatures into a lake that has an updatable fact."""
    lake = Lake(spark, args.root)
    backfill_temperatures(lake.updatable_fact(), _load_weather(spark, args))
    return lake.summary()


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Combine the small files that updates have left in an updatable fact."""
    return compact_fact(Lake(spark, args.root).updatable_fact(), args.rows_per_file)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the quality checks on a published lake."""
    report = checks.check_tables(Lake(spark, args.root).tables())
    checks.enforce_checks(report, args.strict)
    return report


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer SQL over the tables of a published lake."""
    return Lake(spark, args.root).sql(args.statement)


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the fact of a lake to TARGET as plain Parquet, with a folder per year and month."""
    return summarize_month_partitions(
        export_by_month(Lake(spark, args.root).read(FACT), args.target)
    )


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile any CSV files that have a header, with their types inferred."""
    return _PROFILES[args.report](
        {args.files: text_files.read_headered_csv(spark, args.files, infer_types=True)}
    )


def quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split raw sales lines into TARGET/accepted and TARGET/quarantined, and count the faults."""
    lines = text_files.read_lines(spark, args.sales)
    faulty = quarantine_lines(
        lines, f"{args.target}/accepted", f"{args.target}/quarantined"
    )
    return (
        faulty.groupBy("reason", "bad_columns")
        .count()
        .orderBy("count", ascending=False)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the sales files that no earlier run has read to a fact under TARGET."""
    sales = feeds.stream_sales(spark, args.sales, args.files_per_batch)
    load = FactLoad(args.target, sales, _load_weather(spark, args), args.by_month)
    load.start(args.interval).awaitTermination()
    return checks.check_tables({FACT: load.read()})


def stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the three sources as typed staging tables, for the named queries."""
    Staging(spark, args.staging).load(args.sales, args.holidays, args.weather)
    return QUERIES["profile_columns"](spark, args.staging)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on staging tables."""
    return QUERIES[args.name](spark, args.staging)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:31}{function.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("casklake").setLevel(logging.INFO)
    try:
        result = args.run(start_session(), args)
    except (checks.QualityError, FileExistsError, FileNotFoundError) as error:
        print(f"casklake: {error}", file=sys.stderr)
        return 1
    if args.csv:
        text_files.write_headered_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.show, truncate=False)
    return 0


def _load_weather(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return materialize(
        cleansing.cleanse_weather(feeds.read_weather(spark, args.weather))
    )


def _rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return text_files.read_headered_csv(spark, args.rules) if args.rules else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casklake", description="Build, maintain and query a lake of drinks sales."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(
        run: Callable[[SparkSession, argparse.Namespace], DataFrame], *names: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in names:
            command.add_argument(name, help=_ARGUMENTS[name])
        output = command.add_mutually_exclusive_group()
        output.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="print N result rows (default 50)",
        )
        output.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the whole result as CSV with a header",
        )
        output.add_argument(
            "--parquet", metavar="FOLDER", help="write the whole result as Parquet"
        )
        return command

    build_command = add(build, "sales", "holidays", "weather", "root")
    build_command.add_argument(
        "--files",
        type=int,
        metavar="N",
        help="files per table, or per month of the fact",
    )
    build_command.add_argument(
        "--if-exists",
        choices=IF_EXISTS_MODES,
        default="fail",
        help="what to do about old output",
    )
    build_command.add_argument(
        "--fact-layout",
        choices=FACT_LAYOUTS,
        default="flat",
        help="how to store the fact",
    )
    build_command.add_argument(
        "--quarantine-path",
        metavar="FOLDER",
        help="set malformed sales lines aside there",
    )
    for command in (build_command, add(check, "root")):
        command.add_argument(
            "--strict", action="store_true", help="fail when a quality check fails"
        )
    for command in (
        build_command,
        add(update, "deliveries", "holidays", "weather", "root"),
    ):
        command.add_argument(
            "--rules",
            metavar="CSV",
            help="spellings to standardize, from propose_cleansing_rules",
        )
    add(backfill, "weather", "root")
    add(compact, "root").add_argument(
        "--rows-per-file", type=int, default=DEFAULT_ROWS_PER_FILE, metavar="N"
    )
    add(sql, "root", "statement")
    add(export, "root", "target")
    add(profile, "files").add_argument(
        "--report", choices=_PROFILES, default="columns", help="which profile to make"
    )
    add(quarantine, "sales", "target")
    stream_command = add(stream, "sales", "weather", "target")
    stream_command.add_argument("--interval", help="keep running, such as '5 minutes'")
    stream_command.add_argument(
        "--files-per-batch", type=int, default=1000, metavar="N", help="default 1000"
    )
    stream_command.add_argument(
        "--by-month", action="store_true", help="write a folder per year and month"
    )
    add(stage, "sales", "holidays", "weather", "staging")
    add(query, "staging").add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    return parser
