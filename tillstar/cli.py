"""The command line: ``python -m tillstar <command>``. A failed job ends with a non-zero exit code."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.measures.catalog import MEASURES
from tillstar.measures.evaluate import evaluate
from tillstar.model import views
from tillstar.model.calendar import FIRST_DAY, LAST_DAY
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import literal_frame
from tillstar.plans.incremental import apply_new_loads
from tillstar.plans.refresh import RefreshFailed, refresh, get_remaining_stages
from tillstar.plans.stages import History, Stage, StageFailed, read_run_logs
from tillstar.quality import counts
from tillstar.reports.index import REPORTS
from tillstar.session import build_session
from tillstar.sources.catalog import SOURCES, SourceSystem
from tillstar.sources.database import Database
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.tables import CustomerHistoryStream, SilverStream
from tillstar.streaming.totals import DailyRevenueStream, SessionTrafficStream

STREAMS = {
    "customer_history": CustomerHistoryStream,
    "daily_revenue": DailyRevenueStream,
    "session_traffic": SessionTrafficStream,
    **{f"silver_{name}": partial(SilverStream, name=name) for name in SOURCES},
}


def _open_sources(spark: SparkSession, args: argparse.Namespace) -> SourceSystem:
    options = json.loads(args.options.read_text()) if args.options else {}
    if args.sources.startswith("jdbc:"):
        return Database(spark, args.sources, options, args.schema, args.partitions)
    return Landing(spark, args.sources, args.format, options)


def _open_filtered_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    selection: dict[str, list[str]] = {}
    for condition in args.where:
        attribute, _, value = condition.partition("=")
        selection.setdefault(attribute, []).append(value)
    return open_star(spark, args.source).where(selection)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the nightly refresh, or some of its stages."""
    warehouse = Warehouse(spark, args.warehouse)
    chosen = [
        stage for stage in Stage if not args.stages or stage.name.lower() in args.stages
    ]
    done = refresh(
        warehouse,
        _open_sources(spark, args),
        get_remaining_stages(warehouse) if args.restart else chosen,
        history=History(args.history),
        facts_by_month=not args.flat_facts,
        fail_fast=not args.keep_going,
        days=(args.first_day, args.last_day),
        database=args.database,
    )
    return views.build_run_history(read_run_logs(warehouse, *done)).orderBy(
        "started_at"
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry only the new loads into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    done = apply_new_loads(
        warehouse, _open_sources(spark, args), database=args.database
    )
    return views.build_run_history(read_run_logs(warehouse, *done)).orderBy(
        "started_at"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current as files land."""
    job = STREAMS[args.name](
        Landing(spark, args.landing, args.format), args.folder, args.files_per_batch
    )
    job.start(args.every).awaitTermination()
    return job.result()


def _unused(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders of replaced tables and failed writes, which may be removed while no job runs."""
    folders = Warehouse(spark, args.warehouse).unused_folders()
    return literal_frame(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows of every source, and show which are missing."""
    return counts.source_inventory(spark, _open_sources(spark, args)).orderBy(
        "table_name"
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare row counts between the sources and bronze."""
    return counts.reconcile_counts(
        Warehouse(spark, args.warehouse), _open_sources(spark, args)
    ).orderBy("table_name")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, view, check or model by name."""
    return REPORTS[args.name](spark, _open_filtered_star(spark, args))


def _measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate measures by any attributes."""
    return evaluate(_open_filtered_star(spark, args), args.measures, args.by)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL on a warehouse's dimensions, facts and views."""
    views.publish_gold(Warehouse(spark, args.warehouse))
    return spark.sql(args.query)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=50, help="rows to print otherwise (default: 50)"
    )

    sources = argparse.ArgumentParser(add_help=False)
    sources.add_argument(
        "sources", help="landing folder, or JDBC URL of the source database"
    )
    sources.add_argument(
        "--format", default="parquet", help="format of the landed files"
    )
    sources.add_argument(
        "--options", type=Path, help="JSON file of reader options, such as credentials"
    )
    sources.add_argument("--schema", help="database schema that holds the tables")
    sources.add_argument(
        "--partitions", type=int, default=8, help="database connections per table"
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="root folder of the warehouse")

    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument(
        "--database",
        help="register the gold tables and views in this database of Spark's catalog",
    )

    star = argparse.ArgumentParser(add_help=False)
    star.add_argument("source", help="warehouse root or landing folder")
    star.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="ATTRIBUTE=VALUE",
        help="may be repeated",
    )

    parser = argparse.ArgumentParser(prog="tillstar")
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=[*parents, output], help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    nightly = command(_refresh, sources, warehouse, catalog)
    which = nightly.add_mutually_exclusive_group()
    which.add_argument(
        "--stages", nargs="+", choices=[stage.name.lower() for stage in Stage]
    )
    which.add_argument(
        "--restart",
        action="store_true",
        help="start at the stage that failed last time",
    )
    nightly.add_argument(
        "--history",
        choices=[mode.value for mode in History],
        default=History.BY_LOAD.value,
    )
    nightly.add_argument(
        "--flat-facts", action="store_true", help="do not partition the facts by month"
    )
    nightly.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=FIRST_DAY,
        help="start of the calendar",
    )
    nightly.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=LAST_DAY,
        help="end of the calendar",
    )
    nightly.add_argument(
        "--keep-going",
        action="store_true",
        help="run later stages after one has failed",
    )
    command(_update, sources, warehouse, catalog)
    stream = command(_stream)
    stream.add_argument(
        "landing", help="landing folder in which each table is a folder of files"
    )
    stream.add_argument(
        "folder", help="where the job keeps its tables and its progress"
    )
    stream.add_argument(
        "name", choices=list(STREAMS), metavar="name", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--format", default="parquet", help="format of the landed files"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch at an interval such as "5 minutes"'
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of a table that one batch takes",
    )
    command(_unused, warehouse)
    command(_inventory, sources)
    command(_reconcile, sources, warehouse)
    command(_report, star).add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    measure = command(_measure, star)
    measure.add_argument(
        "measures",
        nargs="+",
        choices=list(MEASURES),
        metavar="measure",
        help="any of: %(choices)s",
    )
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    command(_sql, warehouse).add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (RefreshFailed, StageFailed) as failure:
        print(failure, file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
