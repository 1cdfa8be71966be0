"""Command-line interface with one subcommand per job."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.panels import PANEL_COLUMNS
from tillworks.plans import batch, compaction, erasure, repair, serving
from tillworks.plans.deliveries import Warehouse
from tillworks.plans.reporting import REPORTS, run_report
from tillworks.plans.snapshot import dashboard_snapshot, show_dashboard
from tillworks.plans.star import StarSchema
from tillworks.queries import all_queries
from tillworks.session import build_session
from tillworks.sources.csv import read_raw_csv
from tillworks.sources.versioned import list_superseded_dirs
from tillworks.streaming.dashboard import run_live_flow
from tillworks.streaming.ingest import start_ingest
from tillworks.streaming.jobs import STREAMING_JOBS
from tillworks.streaming.sinks import KEEP_RUNNING, Trigger

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw CSV exports and overwrite the clean and curated tables."""
    batch.run_batch(spark, args.input, args.output)
    if args.quarantine:
        repair.Quarantine(spark, args.quarantine).replace(
            read_raw_csv(spark, args.input)
        )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the four KPIs from a clean table and publish them as CSV."""
    serving.run_serving(spark, args.input, args.output)


def _chart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute revenue per category from a clean table, in descending order."""
    return serving.category_chart(spark, args.input)


def _batch_flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the batch, serving and chart jobs in sequence."""
    serving.run_batch_flow(spark, args.input, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load one delivery of CSV exports into the warehouse."""
    Warehouse(spark, args.output).load(
        read_raw_csv(spark, args.input), args.delivery_no
    )


def _star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one delivery of CSV exports into the fact and dimension tables."""
    StarSchema(spark, args.output).load(
        read_raw_csv(spark, args.input), args.delivery_no
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add quarantined rows with repairable dates to the batch job's tables."""
    tables = batch.BatchTables(spark, args.output)
    quarantine = repair.Quarantine(spark, args.input)
    repair.repair_dates(tables, quarantine).groupBy("outcome").count().show()


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the customers listed in a Parquet table from the published tables."""
    erasure.erase_customers(
        spark, args.output, args.serving, spark.read.parquet(args.input)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream JSON purchases from an input directory into Parquet."""
    paths = args.input, args.output, args.checkpoint
    start_ingest(
        spark, *paths, _build_trigger(args), args.files_per_batch
    ).awaitTermination()


def _live_flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest JSON purchases and continuously refresh the dashboard panels."""
    paths = args.input, args.output, args.checkpoint
    run_live_flow(spark, *paths, _build_trigger(args), args.files_per_batch)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in the input directory."""
    job = STREAMING_JOBS[args.job]
    if job.needs_clean and not args.clean:
        raise SystemExit(f"The {args.job} job needs --clean")
    static_tables = (
        {"clean": batch.read_clean_table(spark, args.clean)} if job.needs_clean else {}
    )
    stream_df = job.watch(spark, args.input, args.files_per_batch)
    job.start(
        stream_df, args.output, args.checkpoint, _build_trigger(args), **static_tables
    ).awaitTermination()


def _current(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the current result of a streaming job from its output directory."""
    return STREAMING_JOBS[args.job].read(spark, args.input)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a one-off snapshot of all dashboard panels from a landing directory."""
    return dashboard_snapshot(spark, args.input)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a landing directory into a table partitioned by event date."""
    compaction.compact_landed(spark, args.input, args.output)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories that a job's output tables no longer need."""
    for superseded_dir in list_superseded_dirs(spark, args.input):
        print(superseded_dir)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on CSV exports, a clean table or a landing directory."""
    return run_report(spark, args.name, args.input)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of source tables."""
    return all_queries()[args.name](spark, args.input)


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return Trigger(args.interval, args.drain)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Shop analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", *path_options):
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    def add_report_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--output", metavar="PATH", help="a new folder to write Parquet to"
        )
        return subparser

    def add_stream_command(
        name: str, handler: Command, files_per_batch: int = 0
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "output", "checkpoint")
        subparser.add_argument(
            "--interval", default=KEEP_RUNNING.interval, help="between triggers"
        )
        subparser.add_argument(
            "--drain", action="store_true", help="end once no files wait"
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=files_per_batch,
            help="0 for no limit",
        )
        return subparser

    add_command("batch", _batch, "output").add_argument(
        "--quarantine", metavar="PATH", help="a folder to keep the rejected rows in"
    )
    add_command("serve", _serve, "output")
    add_report_command("chart", _chart)
    add_command("batch-flow", _batch_flow, "output")
    for name, load_handler in (("load", _load), ("star", _star)):
        add_command(name, load_handler, "output").add_argument(
            "--delivery-no", type=int, help="leave out for the opening load"
        )
    add_command("repair", _repair, "output")
    add_command("erase", _erase, "output", "serving")
    add_stream_command("ingest", _ingest, files_per_batch=1)
    add_stream_command("live-flow", _live_flow)
    follow_parser = add_stream_command("follow", _follow)
    follow_parser.add_argument("job", choices=STREAMING_JOBS)
    follow_parser.add_argument(
        "--clean", metavar="PATH", help="the clean table, for the categories job"
    )
    add_report_command("current", _current).add_argument("job", choices=STREAMING_JOBS)
    add_report_command("snapshot", _snapshot)
    add_command("compact", _compact, "output")
    add_command("superseded", _superseded)
    add_report_command("report", _report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    query_parser = add_report_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    start_time = time.monotonic()
    result_df = args.run(build_session("tillworks", args.master), args)
    if result_df is not None:
        _write_or_show_result(result_df, args.output)
    log.info("Finished in %.1f seconds", time.monotonic() - start_time)


def _write_or_show_result(result_df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result_df.write.parquet(output_dir)
    elif result_df.columns == PANEL_COLUMNS:
        show_dashboard(result_df)
    else:
        result_df.show(truncate=60)
