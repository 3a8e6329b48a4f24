"""The command line: ``python -m quayside <command>``."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.calendar import Month
from quayside.layouts import EXPORTS, LAYOUTS, LEGACY_EXPORTS, PACKAGES, Layout
from quayside.operators import quality
from quayside.plans import compaction, merges
from quayside.plans.refresh import find_files, refresh
from quayside.plans.warehouse import Warehouse
from quayside.queries import (
    audits,
    batches,
    deliveries,
    estimates,
    files,
    reports,
    streams,
)
from quayside.session import build_session
from quayside.sources.files import NoReadableFilesError, read_records
from quayside.sources.reports import create_report_df
from quayside.sources.tables import MissingTableError
from quayside.streaming.ingest import FileIngest, read_record_stream

Command = Callable[[SparkSession, Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (files, deliveries, reports, audits, batches, streams, estimates)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

_LAYOUTS_BY_SOURCE = {layout.source_name: layout for layout in LAYOUTS}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_doc_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.master), options)
    except (MissingTableError, NoReadableFilesError) as error:
        print(f"quayside: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.save(
            options.output, options.format, header=True, ignoreNullFields=False
        )
    else:
        result.orderBy(*result.columns[:2]).show(options.show, truncate=False)
    return 0


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the warehouse from delimited files and account for every row."""
    layouts, file_names = _resolve_sources(options)
    report = refresh(
        spark,
        options.input,
        options.warehouse,
        file_names,
        layouts=layouts,
        flat=options.flat,
        multiline=options.multiline,
        repair=options.repair,
        narrow=options.narrow,
        expected_year=options.year,
    )
    return report.row_accounts()


def _trend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Each day's mean unit FOB value and its percent change."""
    return Warehouse(spark, options.warehouse).daily_trend(options.start, options.end)


def _ranking(spark: SparkSession, options: Namespace) -> DataFrame:
    """All exporters, ranked within each week that the range touches."""
    return Warehouse(spark, options.warehouse).weekly_ranking(
        options.start, options.end
    )


def _weight(spark: SparkSession, options: Namespace) -> DataFrame:
    """The mean of the range's daily weights per package."""
    warehouse = Warehouse(spark, options.warehouse)
    return warehouse.average_weight(
        options.start, options.end, fanout=not options.no_fanout
    )


def _quality(spark: SparkSession, options: Namespace) -> DataFrame:
    """The quality profile of the last refresh, with each column's finding."""
    profile = Warehouse(spark, options.warehouse).report("quality_profile").read()
    return quality.format_profile(quality.with_findings(profile))


def _rejects(spark: SparkSession, options: Namespace) -> DataFrame:
    """The rows in the quarantine."""
    return Warehouse(spark, options.warehouse).quarantine.read()


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over the curated tables, the fact table and the three views."""
    Warehouse(spark, options.warehouse).register_models()
    return spark.sql(options.statement)


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge delivered rows into the curated tables."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.exports:
        merges.upsert_declarations(warehouse, spark.read.parquet(*options.exports))
    if options.packages:
        merges.append_new_packages(warehouse, spark.read.parquet(*options.packages))
    return warehouse.stored_counts()


def _reload(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace some months of the export table with the rows of the export files."""
    warehouse = Warehouse(spark, options.warehouse)
    (layout, _), file_names = _resolve_sources(options)
    found = find_files(
        spark, options.input, layout, file_names[layout.source_name], options.flat
    )
    merges.reload_months(
        warehouse, read_records(spark, found.readable, layout), options.months
    )
    return warehouse.stored_counts()


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the small files of a curated table, and list the files that it no longer uses."""
    table = Warehouse(spark, options.warehouse).table(
        _LAYOUTS_BY_SOURCE[options.source]
    )
    return compaction.compact(table, options.target_mb << 20).superseded_files


def _folders(spark: SparkSession, options: Namespace) -> DataFrame:
    """The folders that hold each table's current rows, and the superseded ones."""
    warehouse = Warehouse(spark, options.warehouse)
    listed = [
        {
            "table": table.path.removeprefix(f"{warehouse.folder}/"),
            "state": state,
            "folder": folder,
        }
        for table in warehouse.tables()
        for state, folders in [
            ("current", table.current_folders()),
            ("superseded", table.superseded_folders()),
        ]
        for folder in folders
    ]
    if not listed:
        raise MissingTableError(f"no rows have been written to {warehouse.folder} yet")
    return create_report_df(spark, listed)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the files that have arrived in a folder since the last run, and show the ledger."""
    job = FileIngest(spark, options.landing, _LAYOUTS_BY_SOURCE[options.source])
    records = read_record_stream(spark, options.inbox, job.layout)
    job.start(records, every=options.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return QUERIES[options.name](spark, options.data)


def _resolve_sources(
    options: Namespace,
) -> tuple[list[Layout], dict[str, list[str] | None]]:
    """Each source's layout and files: the defaults, then the configuration, then the options."""
    configuration = (
        json.loads(Path(options.config).read_text("utf-8")) if options.config else {}
    )
    if unknown := configuration.keys() - _LAYOUTS_BY_SOURCE.keys():
        raise ValueError(f"{options.config} names unknown sources {sorted(unknown)}")
    exports = LEGACY_EXPORTS if options.legacy else EXPORTS
    layouts, file_names = [], {}
    for layout, named in ((exports, options.exports), (PACKAGES, options.packages)):
        settings = dict(configuration.get(layout.source_name, {}))
        listed = settings.pop("files", None)
        file_names[layout.source_name] = named or listed
        layouts.append(layout.configured(**settings))
    return layouts, file_names


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "quayside", description="Load and analyse export declarations."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name the ready-made queries.")

    def command(run: Command, on_warehouse: bool = True) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = _get_doc_summary(run)
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=run)
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument("--output", help="write the whole result to this new folder")
        sub.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
        sub.add_argument(
            "--show", type=int, default=40, help="rows to print without --output"
        )
        if on_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="folder of the warehouse"
            )
        return sub

    refreshing = command(_refresh)
    reloading = command(_reload)
    for sub in (refreshing, reloading):
        sub.add_argument(
            "--input", required=True, help="folder with one subfolder per source"
        )
        sub.add_argument(
            "--exports", nargs="+", help="expected export files; default: all"
        )
        sub.add_argument(
            "--flat", action="store_true", help="the files lie directly in --input"
        )
        sub.add_argument(
            "--config", help="JSON file with each source's files and format"
        )
        sub.add_argument(
            "--legacy", action="store_true", help="read exports as old loaders did"
        )
    reloading.set_defaults(packages=None)
    refreshing.add_argument(
        "--packages", nargs="+", help="expected package files; default: all"
    )
    refreshing.add_argument(
        "--year", type=int, default=quality.EXPECTED_YEAR, help="expected year"
    )
    refreshing.add_argument(
        "--narrow", action="store_true", help="store whole numbers as integers"
    )
    reading = refreshing.add_mutually_exclusive_group()
    reading.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quotes"
    )
    reading.add_argument(
        "--repair", action="store_true", help="mend broken and shifted records"
    )
    reloading.add_argument(
        "--months", type=_month, nargs="+", required=True, help="as yyyy-MM"
    )

    trend = command(_trend)
    ranking = command(_ranking)
    weight = command(_weight)
    for sub in (trend, ranking, weight):
        sub.add_argument(
            "start", type=date.fromisoformat, help="first day, as yyyy-MM-dd"
        )
        sub.add_argument("end", type=date.fromisoformat, help="last day, inclusive")
    weight.add_argument(
        "--no-fanout", action="store_true", help="count rows once, not per pair"
    )

    command(_quality)
    command(_rejects)
    command(_sql).add_argument("statement")

    command(_folders)
    compacting = command(_compact)
    compacting.add_argument("source", choices=_LAYOUTS_BY_SOURCE)
    compacting.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_BYTES >> 20
    )

    merging = command(_merge)
    merging.add_argument(
        "--exports", nargs="+", help="Parquet paths of delivered item rows"
    )
    merging.add_argument(
        "--packages", nargs="+", help="Parquet paths of delivered package rows"
    )

    ingesting = command(_ingest, on_warehouse=False)
    ingesting.add_argument("source", choices=_LAYOUTS_BY_SOURCE)
    ingesting.add_argument(
        "--inbox", required=True, help="folder that files are moved into"
    )
    ingesting.add_argument(
        "--landing", required=True, help="folder for tables and checkpoint"
    )
    ingesting.add_argument(
        "--every", help="keep running, and look again after, say, '1 minute'"
    )

    querying = command(_query, on_warehouse=False)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    querying.add_argument("--data", required=True, help="folder of Parquet tables")
    return parser


def _month(text: str) -> Month:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
