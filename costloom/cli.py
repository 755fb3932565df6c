"""Command-line interface: ``python -m costloom <command>``, or ``spark-submit costloom/__main__.py <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.plans.curate import (
    curate_increment,
    update_fact,
    publish_dimensions,
    rebuild_model,
)
from costloom.plans.end_to_end import run_all
from costloom.plans.explain import explain_top_anomaly
from costloom.plans.ingest import load_stage
from costloom.plans.load_history import LoadHistory
from costloom.plans.raw_retention import compact_raw
from costloom.plans.reporting import refresh_reports
from costloom.plans.restate import export_and_restate
from costloom.plans.retraction import retract_files
from costloom.plans.views import Views
from costloom.queries import (
    anomalies,
    curated,
    explanations,
    flows,
    learned,
    loading,
    pricing,
    spend,
    streams,
)
from costloom.schemas import FILENAMES, LINE_ITEMS, USAGE_LINES
from costloom.session import cluster_session, local_session
from costloom.sources.stage import Stage
from costloom.sources.warehouse import Warehouse
from costloom.streaming.file_load import loading_continuously

_QUERY_MODULES = (
    pricing,
    loading,
    curated,
    spend,
    anomalies,
    explanations,
    flows,
    streams,
    learned,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return local_session() if options.local else cluster_session()


def _list(_options: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    result_df = available_queries()[options.name](
        _get_spark_session(options), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _run(options: argparse.Namespace) -> None:
    usage_df = (
        _get_spark_session(options).read.schema(USAGE_LINES).parquet(options.usage)
    )
    print(
        f"finished: {run_all(usage_df, options.root, options.day, resume=not options.anew).root}"
    )


def _load(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    stage = Stage(spark, options.stage)
    warehouse = Warehouse(spark, options.warehouse)
    if options.every:
        with loading_continuously(
            stage, warehouse, options.curate, options.every
        ) as query:
            query.awaitTermination()
    else:
        load_stage(stage, warehouse)
        if options.curate:
            update_fact(warehouse)
        print(f"raw rows: {LoadHistory(warehouse).raw_rows()}")


def _status(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    status_df = LoadHistory(Warehouse(spark, options.warehouse)).status(
        Stage(spark, options.stage).listing()
    )
    status_df.orderBy("folder_date", ascending=False).show(10_000)


def _curate(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    if options.incremental or options.through:
        curate_increment(warehouse.raw.read(), warehouse, options.through)
        publish_dimensions(warehouse.fact.read(), warehouse)
        print(f"fact rows: {warehouse.fact.read().count()}")
    else:
        rebuild_model(warehouse.raw.read(), warehouse, options.expect_dates).show(
            vertical=True
        )


def _restate(options: argparse.Namespace) -> None:
    line_items_df = (
        _get_spark_session(options).read.schema(LINE_ITEMS).parquet(options.lines)
    )
    print(
        f"fact rows: {export_and_restate(line_items_df, options.stage, options.warehouse).count()}"
    )


def _retract(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    retract_files(
        warehouse.spark.createDataFrame(zip(options.filenames), FILENAMES), warehouse
    )
    print(f"fact rows: {warehouse.fact.read().count()}")


def _compact(options: argparse.Namespace) -> None:
    print(
        f"months compacted: {len(compact_raw(Warehouse(_get_spark_session(options), options.warehouse)))}"
    )


def _report(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    for name, report_df in refresh_reports(
        warehouse.fact.read(), warehouse, options.day
    ).items():
        print(f"{name}: {report_df.count()} rows")


def _explain(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    explain_top_anomaly(warehouse.fact.read(), warehouse).show(
        truncate=False, vertical=True
    )


def _sql(options: argparse.Namespace) -> None:
    Views(Warehouse(_get_spark_session(options), options.warehouse)).sql(
        options.statement
    ).show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="costloom", description="Cloud cost and usage analytics on Spark."
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine with settings for small data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list, "list the ready-made queries")

    query = add_command("query", _query, "run a ready-made query")
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )

    run = add_command(
        "run",
        _run,
        "price, export, load, curate, report and explain; resumes a stopped run",
    )
    run.add_argument(
        "--usage", required=True, help="the Parquet table of metered usage"
    )
    run.add_argument("--root", required=True, help="the folder that holds the runs")
    run.add_argument(
        "--anew",
        action="store_true",
        help="abandon an unfinished run instead of resuming it",
    )

    load = add_command(
        "load",
        _load,
        "load new JSON files of any layout, plain or gzip, into the raw table",
    )
    load.add_argument(
        "--curate", action="store_true", help="keep the fact current as well"
    )
    load.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )

    curate = add_command(
        "curate", _curate, "rebuild the fact and its dimensions from the raw table"
    )
    mode_group = curate.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="only add what has been loaded since the last run",
    )
    mode_group.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the same, but only up to this load day",
    )
    mode_group.add_argument(
        "--expect-dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FROM", "TO"),
        help="fail on other usage dates",
    )

    status = add_command(
        "status", _status, "count each day folder's loaded, failed and pending files"
    )
    compact = add_command(
        "compact", _compact, "fold the raw table's finished months into few large files"
    )

    restate = add_command(
        "restate",
        _restate,
        "export line items over an earlier export, load them and restate the fact",
    )
    restate.add_argument(
        "--lines", required=True, help="the Parquet table of line items"
    )

    retract = add_command(
        "retract", _retract, "take files back out of the fact and its dimensions"
    )
    retract.add_argument("filenames", nargs="+", help="as the raw table has them")

    report = add_command(
        "report", _report, "refresh the six spend reports from the fact"
    )
    explain = add_command("explain", _explain, "explain the worst spike in the fact")

    sql = add_command(
        "sql",
        _sql,
        "query the stored tables, for example raw_records, fact and dim_tags",
    )
    sql.add_argument("statement", help="a Spark SQL query; its first rows are shown")

    for stage_parser in (load, status, restate):
        stage_parser.add_argument(
            "--stage", required=True, help="the folder in which the files land"
        )
    for warehouse_parser in (
        load,
        status,
        curate,
        restate,
        retract,
        compact,
        report,
        explain,
        sql,
    ):
        warehouse_parser.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
    for reporting_parser in (run, report):
        reporting_parser.add_argument(
            "--day",
            required=True,
            type=date.fromisoformat,
            help="the day to drill into",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("costloom").setLevel(logging.INFO)
    options.action(options)
