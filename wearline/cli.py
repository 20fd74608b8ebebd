"""Run a job from the command line: `python -m wearline <job> --help` shows its options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wearline import plans
from wearline.operators.splits import Periods
from wearline.session import build_session
from wearline.sources.fleet import Fleet
from wearline.storage import scratch_scope
from wearline.streaming.events import (
    DailyEventCounts,
    ReadingsAtEvents,
    RecentEventFlags,
)
from wearline.streaming.files import FileIngest
from wearline.streaming.labels import LabelRefresh
from wearline.streaming.readings import (
    CleanReadings,
    LatestRul,
    RollingStats,
    ZscoreAlerts,
)

STREAM_JOBS = {
    "incremental_ingest": FileIngest,
    "incremental_label_refresh": LabelRefresh,
    "stream_clean_readings": CleanReadings,
    "stream_daily_event_counts": DailyEventCounts,
    "stream_latest_rul": LatestRul,
    "stream_readings_at_events": ReadingsAtEvents,
    "stream_recent_event_flags": RecentEventFlags,
    "stream_rolling_stats": RollingStats,
    "stream_zscore_alerts": ZscoreAlerts,
}

# Option parsers, keyed by the job parameter's type annotation. Parameters of unsupported types are Python-only.
_ARG_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    Sequence[int]: lambda numbers: [int(number) for number in numbers.split(",")],
    float: float,
    Fleet: str,
    Periods: lambda dates: Periods(*dates.split(",")),
}
_ARG_HELP = {
    "data_dir": "the folder of the Parquet tables",
    "exports": "the folder of the fleet's CSV exports",
    "inbox": "the folder of delivered files",
    "output": "where to keep tables, models and reports; default: a new folder under spark.checkpoint.dir",
    "model": "the folder of a saved model; default: train and save one first",
    "machines": "machine numbers with commas between; default: all",
    "start": "the first time to include",
    "end": "the first time to leave out",
    "periods": "four dates with commas between: the first days of train, validation and test, and the day after test",
    "folder": "where the job keeps its checkpoint and tables",
    "history": "the folder of the fleet's stored Parquet tables",
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs defined in `wearline.plans`, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, "wearline.plans.")
    )
    return discover_jobs(map(importlib.import_module, module_names))


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that take a `spark` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in _get_parameters(function)
    }


def _get_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_parameters(job).values():
            option = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.annotation in _ARG_PARSERS:
                subparser.add_argument(
                    option,
                    type=_ARG_PARSERS[parameter.annotation],
                    required=required,
                    default=None if required else parameter.default,
                    help=_ARG_HELP.get(parameter.name, "default: %(default)s"),
                )
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--source", required=True, help="the folder in which new input arrives"
            )
            subparser.add_argument(
                "--every",
                help='keep running at an interval such as "1 minute"; default: catch up',
            )
            subparser.add_argument(
                "--compact",
                action="store_true",
                help="snapshot the job's tables before starting",
            )
        subparser.add_argument(
            "--result",
            help="a new Parquet table for the returned rows; default: show the first",
        )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.job
    parameters = _get_parameters(args.job)
    job_kwargs = {
        name: (
            Fleet.open(spark, value) if parameters[name].annotation is Fleet else value
        )
        for name, value in vars(args).items()
        if name in parameters
    }
    if job not in STREAM_JOBS.values():
        return job(spark, **job_kwargs)

    stream_job = job(spark, **job_kwargs)
    source = args.source if job is FileIngest else Fleet.stream(spark, args.source)
    if args.compact:
        stream_job.compact()
    if not args.every:
        return stream_job.catch_up(source)
    stream_job.start(source, processingTime=args.every).awaitTermination()
    return stream_job.result()


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected from `jobs` (the fleet jobs by default). Any error exits with a non-zero status."""
    args = _build_parser(jobs or get_batch_jobs() | STREAM_JOBS).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result_df = _run_job(spark, args)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show()
