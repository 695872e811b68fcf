"""Command line: run the study, look at its results, load deliveries, score a schedule, or run a single job."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightlens import plans
from flightlens.ml.scoring import score_scheduled_flights
from flightlens.session import create_session_builder
from flightlens.sources import files
from flightlens.sources.airports import read_airport_master
from flightlens.sources.reports import OutputFolder
from flightlens.sources.results import read_model_metrics, read_run_record
from flightlens.streaming.ingest import read_ledger, start_ingest_stream
from flightlens.study.exploration import MISSING_RATE_REPORT, read_most_missing
from flightlens.study.run import run_study

MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame, vertical: bool = False) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False, vertical=vertical)


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    run_record = run_study(
        spark,
        options.flights,
        options.positions,
        options.airports,
        options.output,
        options.row_limit,
    )
    _show(run_record, vertical=True)


def _results(spark: SparkSession, options: argparse.Namespace) -> None:
    output = OutputFolder(spark, options.output)
    _show(read_run_record(output), vertical=True)
    _show(read_model_metrics(output))
    if output.has(MISSING_RATE_REPORT):
        _show(read_most_missing(output))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    output = OutputFolder(spark, options.output)
    query = start_ingest_stream(
        options.landing,
        output,
        options.files_per_batch,
        options.interval,
        options.multi_line,
    )
    query.awaitTermination()
    _show(read_ledger(output))


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    files.require_path(spark, options.schedule, "schedule")
    files.require_path(spark, options.model, "saved model")
    schedule = spark.read.parquet(options.schedule)
    airports = read_airport_master(spark, options.airports)
    scores = score_scheduled_flights(
        schedule, airports, PipelineModel.load(options.model)
    )
    _show(OutputFolder(spark, options.output).write_table("scored_schedule", scores))


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.job(spark, options.data_dir)
    _show(
        OutputFolder(spark, options.output).write_table(options.job.__name__, result)
        if options.output
        else result
    )


def _find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        job = pkgutil.resolve_name(f"{plans.__name__}.{name}")
    except (AttributeError, ValueError):
        job = None
    if not callable(job):
        raise argparse.ArgumentTypeError(f"there is no job {name}")
    return job


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    study = add_command("study", _study, "run the whole delay study")
    study.add_argument(
        "flights", help="flights as CSV (a file or a folder) or as a Parquet table"
    )
    study.add_argument("output", help="folder for reports, models and the run record")
    study.add_argument(
        "--positions", required=True, help="map positions: iata, lat, lon"
    )
    study.add_argument(
        "--airports",
        help="airport master; without it, states are UNK and no routes are mapped",
    )
    study.add_argument(
        "--row-limit",
        type=int,
        help="use only this many flights from the start of the input",
    )

    results = add_command("results", _results, "show the figures of a finished study")
    results.add_argument("output", help="the study's output folder")

    load = add_command(
        "load", _load, "load the CSV files of a folder that have not been loaded yet"
    )
    load.add_argument("landing", help="folder in which the files arrive")
    load.add_argument(
        "output", help="folder for the flights, quarantine and ledger tables"
    )
    load.add_argument(
        "--files-per-batch", type=int, help="most files to load at a time"
    )
    load.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )
    load.add_argument(
        "--interval",
        help="keep watching, with this pause between batches, such as '1 minute'",
    )

    score = add_command("score", _score, "score planned flights with a saved model")
    score.add_argument("schedule", help="planned flights as a Parquet table")
    score.add_argument("model", help="a model folder that the study saved")
    score.add_argument("output", help="folder for the scored_schedule table")
    score.add_argument(
        "--airports", help="the airport master that the model was trained with"
    )

    job = add_command(
        "job", _job, "run one ready-made job on a folder of Parquet tables"
    )
    job.add_argument(
        "job",
        type=_find_job,
        help="module and function in flightlens.plans, such as delays.top_routes",
    )
    job.add_argument(
        "data_dir", help="folder that holds flights.parquet and the other tables"
    )
    job.add_argument(
        "--output",
        help="also save the result in this folder, as a table named after the job",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings, ``spark.checkpoint.dir`` among them, come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    spark = create_session_builder().getOrCreate()
    try:
        options.action(spark, options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(str(exc)) from None
