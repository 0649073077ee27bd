"""Command-line interface: ``python -m roadpulse JOB ...`` for batch jobs and ``watch STREAM ...`` for streams."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans import (
    density,
    diagnostics,
    evaluation,
    features,
    forecast,
    history,
    ingest,
    maintenance,
    requests,
    routes,
    scoring,
    selection,
    splitting,
    study,
    timeline,
    training,
)
from roadpulse.session import build_session
from roadpulse.sources.outputs import OutputTable
from roadpulse.sources.tables import read_table
from roadpulse.streaming import files as file_streams
from roadpulse.streaming import readings as reading_streams
from roadpulse.streaming import requests as request_streams
from roadpulse.streaming import scores as score_streams
from roadpulse.streaming.runtime import StreamSite

STREAMS = {
    "file_loading": file_streams.start_file_loading,
    "live_density": reading_streams.start_live_density,
    "latest_history": reading_streams.start_latest_history,
    "answers": request_streams.start_answers,
    "band_counts": request_streams.start_band_counts,
    "delays": request_streams.start_delays,
    "error_metrics": score_streams.start_error_metrics,
}

_DATA_MODULES = (ingest, maintenance, density, history, timeline, features, diagnostics)
_MODEL_MODULES = (
    splitting,
    training,
    selection,
    forecast,
    study,
    evaluation,
    requests,
    routes,
    scoring,
)
_STREAM_MODULES = (file_streams, reading_streams, request_streams, score_streams)
_INPUTS = (["spark", "data_dir"], ["spark", "csv_dir"])
_OPTION_TYPES = {"fallback_delay": float, "clock": time.fromisoformat, "horizon": int}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that run on a directory of input tables or CSV files, keyed by name."""
    return {
        name: function
        for module in (*_DATA_MODULES, *_MODEL_MODULES, *_STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] in _INPUTS
        and function.__annotations__["return"] == "DataFrame"
    }


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, save: str | None, **arguments
) -> None:
    result_df = job(spark, **arguments)
    if save:
        OutputTable(spark, save).replace(result_df)
    else:
        result_df.show(truncate=False)


def _watch(
    spark: SparkSession,
    stream: str,
    data_dir: str | None,
    model_dir: str | None,
    **site,
) -> None:
    start_stream = STREAMS[stream]
    loaders = {
        "locations": partial(read_table, spark, data_dir, "junction_locations"),
        "model": partial(requests.stored_model, spark, data_dir, model_dir=model_dir),
    }
    required_inputs = loaders.keys() & inspect.signature(start_stream).parameters.keys()
    if required_inputs and not data_dir:
        raise SystemExit(f"The stream {stream} needs --data-dir")
    StreamSite(spark, **site).run(
        partial(start_stream, **{name: loaders[name]() for name in required_inputs})
    )


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    parser = argparse.ArgumentParser(
        prog="roadpulse", description="Traffic-density analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(action=partial(_run_job, job))
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish the result there instead of showing its top",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_OPTION_TYPES.get(parameter.name, str),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )

    watch = subparsers.add_parser(
        "watch",
        parents=[common],
        help="Run a stream on files as they land in an inbox.",
    )
    watch.set_defaults(action=_watch)
    watch.add_argument("stream", choices=STREAMS)
    watch.add_argument(
        "--inbox-dir",
        required=True,
        help="holds a folder of arriving files per input table",
    )
    watch.add_argument(
        "--output-dir",
        required=True,
        help="holds the stream's tables and its checkpoint",
    )
    watch.add_argument(
        "--interval",
        help="such as '1 minute'; without it, work off what has arrived and stop",
    )
    watch.add_argument(
        "--data-dir", help="holds the junction locations and the model catalog"
    )
    watch.add_argument(
        "--model-dir",
        help="a published model to use instead of the catalog's serving model",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    action = arguments.pop("action")
    master = arguments.pop("master")
    action(build_session(master), **arguments)
