"""The command line: one subcommand per job that a scheduler would start."""

import argparse
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.kmeans import DEFAULT_SEARCH_CONFIG, Search
from tillcast.operators.segment_model import DEFAULT_K
from tillcast.operators.series import HOLDOUT, HORIZON
from tillcast.plans import data_quality, runs
from tillcast.plans.incremental import StoreDailySales, StoreForecasts
from tillcast.plans.store_segments import MAX_K
from tillcast.session import build_session
from tillcast.sources.database import Database, extract_warehouse
from tillcast.sources.run_folder import RunFolder
from tillcast.sources.warehouse import Warehouse, read_table
from tillcast.streaming import daily_totals, segments, store_totals
from tillcast.streaming.sales_stream import Feed

_STREAMING_JOBS = {
    "daily-sales": daily_totals.stream_daily_sales,
    "forecast-monitor": daily_totals.stream_forecast_monitor,
    "store-features": store_totals.stream_store_features,
    "store-segments": segments.stream_store_segments,
    "online-segments": segments.stream_online_segments,
}

_FOLDER_ARG_HELP = {
    "source": "folder of the warehouse tables",
    "output": "folder in which each run makes a folder of its own",
    "state": "folder that holds the job's tables from run to run",
    "load": "Parquet file or folder of new sale lines",
}


def forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast the chain and its categories, and backtest the model."""
    runs.sales_forecast_run(
        spark, options.source, options.output, options.horizon, options.holdout
    )


def segment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Segment the stores and write the reports."""
    search = Search(options.starts, options.seed)
    runs.store_segmentation_run(
        spark,
        options.source,
        options.output,
        options.max_k,
        search,
        options.scored_stores,
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the segment reports from a saved model, or at a given k, without choosing k."""
    runs.saved_segmentation_report(
        spark, options.source, options.output, options.model, options.k
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count and quarantine the fact rows with null or unknown ids."""
    data_quality.warehouse_key_audit(spark, options.source, options.output).show()


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the database at TILLCAST_DB_URL into files, and print their folder."""
    database = Database.from_environment(connections=options.connections)
    print(extract_warehouse(spark, database, options.output).folder)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Have the database at TILLCAST_DB_URL answer a query, and write its result."""
    database = Database.from_environment(connections=options.connections)
    result = database.query(spark, options.sql, options.split_by)
    RunFolder(spark, "query", options.output).parquet("result", result)


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a load of sale lines into the stored daily sales of the stores."""
    table = StoreDailySales(Warehouse(spark, options.source), options.state)
    table.merge(read_table(spark, "factsales", options.load), options.name)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refit the stored forecasts of the stores that have lines in a load."""
    stored = StoreForecasts(Warehouse(spark, options.source), options.state)
    stored.refresh(read_table(spark, "factsales", options.load), options.name)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a result table current as files of sale lines arrive."""
    feed = Feed(options.arrivals, options.files_per_batch, options.interval)
    if options.model and options.table != "store-segments":
        raise SystemExit("--model applies only to store-segments")
    model = {"model_path": options.model} if options.model else {}
    _STREAMING_JOBS[options.table](spark, options.source, options.state, feed, **model)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any one batch job and write its result."""
    name = options.table.__name__
    run = RunFolder(spark, name, options.output)
    write = run.csv if options.csv else run.parquet
    write(name, options.table(spark, options.source))


def _batch_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        job = getattr(import_module(f"tillcast.plans.{module}"), function)
    except (ImportError, AttributeError):
        job = None
    if not isfunction(job) or list(signature(job).parameters)[:2] != [
        "spark",
        "source",
    ]:
        raise argparse.ArgumentTypeError(f"{name} is not a job in tillcast.plans")
    return job


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Retail analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *folders: str) -> Callable:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_ARG_HELP[folder])
        return subparser.add_argument

    option = command(forecast, "source", "output")
    option("--horizon", type=int, default=HORIZON, help="days to forecast")
    option("--holdout", type=int, default=HOLDOUT, help="sales days to hold out")

    option = command(segment, "source", "output")
    option("--max-k", type=int, default=MAX_K, help="most segments to try")
    option(
        "--starts",
        type=int,
        default=DEFAULT_SEARCH_CONFIG.n_starts,
        help="k-means starts per k",
    )
    option(
        "--seed",
        type=int,
        default=DEFAULT_SEARCH_CONFIG.seed,
        help="seed of those starts",
    )
    option(
        "--scored-stores", type=int, help="estimate silhouettes from this many stores"
    )

    option = command(report, "source", "output")
    option("--model", help="saved model, such as a segmentation run's")
    option(
        "--k", type=int, default=DEFAULT_K, help="segments to fit if no model is given"
    )

    command(audit, "source", "output")

    option = command(extract, "output")
    option(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections at a time",
    )

    option = command(query, "output")
    option("sql", help="a query in the database's own SQL")
    option(
        "--split-by",
        nargs="+",
        default=(),
        help="whole-number columns to split the result by",
    )
    option(
        "--connections",
        type=int,
        default=Database.connections,
        help="parts of a split result",
    )

    for job in (merge, refresh):
        option = command(job, "source", "state", "load")
        option("--name", required=True, help="name under which the load counts once")

    option = command(stream, "source", "state")
    option("table", choices=_STREAMING_JOBS, help="the result to keep current")
    option("--arrivals", help="folder to watch; by default the warehouse's sales table")
    option(
        "--files-per-batch",
        type=int,
        default=Feed.files_per_batch,
        help="most files at once",
    )
    option(
        "--interval",
        help='keep running, and look for new files this often, as in "5 minutes"',
    )
    option(
        "--model", help="saved model for store-segments, such as a segmentation run's"
    )

    option = command(export, "source", "output")
    option(
        "table", type=_batch_job, help="module and job, as in forecasts.store_forecast"
    )
    option("--csv", action="store_true", help="write CSV instead of Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    options.job(build_session(f"tillcast {options.job.__name__}"), options)
