"""CLI for running the full pipeline from a settings file, or a single job on a data directory."""

import argparse
import inspect
import json
import tomllib
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from gaugeflow import workflow
from gaugeflow.operators.summary import with_headings
from gaugeflow.plans.catalogue import AREAS, JOBS, Job
from gaugeflow.session import build_session
from gaugeflow.settings import RunSettings, SettingsError, require
from gaugeflow.sources.services import (
    ArchiveService,
    FileService,
    RecordedService,
    Service,
)
from gaugeflow.sources.tables import read_available_lookups
from gaugeflow.sources.web import Client, WebService

SERVICES = {
    "web": WebService,
    "files": FileService,
    "recorded": RecordedService,
    "archive": ArchiveService,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except SettingsError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gaugeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the single jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run the whole job")
    run_parser.add_argument(
        "settings", help="a TOML file with the run's settings and its [service]"
    )
    run_parser.set_defaults(command=_run_everything)

    job_parser = subparsers.add_parser("job", help="run a single job")
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir", help="the folder with the input tables")
    job_parser.add_argument(
        "settings", nargs="*", metavar="setting=value", help="such as output_dir=out"
    )
    job_parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    job_parser.set_defaults(command=_run_job)

    for subparser in (run_parser, job_parser):
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(f"\n{area.__doc__.splitlines()[0]}")
        for name, job in JOBS.items():
            if job.__module__ == area.__name__:
                print(f"  {name:34} {job.__doc__.splitlines()[0]}")


def _run_everything(options: argparse.Namespace) -> None:
    try:
        with open(options.settings, "rb") as file:
            config = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"Cannot read {options.settings}: {error}") from error
    service_config = config.pop("service", {})
    settings = _instantiate(RunSettings, {"as_of": datetime.now(UTC)} | config)
    spark = build_session()
    service = _create_service(spark, service_config)
    has_tables = isinstance(service, RecordedService)
    stored_lookups = (
        read_available_lookups(spark, service.data_dir) if has_tables else None
    )
    result = workflow.run(spark, settings, service, stored_lookups)
    with_headings(result.report).show(options.show, truncate=False)
    result.totals.show()


def _create_service(spark: SparkSession, config: dict) -> Service:
    kind = config.pop("kind", None)
    require(kind in SERVICES, "service.kind", f"one of {list(SERVICES)}", kind)
    if "client" in config:
        config["client"] = _instantiate(Client, config["client"])
    return _instantiate(SERVICES[kind], {"spark": spark} | config)


def _instantiate(cls: type, kwargs: dict):
    try:
        inspect.signature(cls).bind(**kwargs)
    except TypeError as error:
        raise SettingsError(f"Wrong settings for {cls.__name__}: {error}") from error
    return cls(**kwargs)


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    settings = dict(_parse_setting(job, arg) for arg in options.settings)
    result_df = job(build_session(), options.data_dir, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    result_df.show(options.show, truncate=False)


def _parse_setting(job: Job, arg: str) -> tuple[str, object]:
    """Parse a `name=value` argument using the job's type annotation for that setting."""
    name, _, value = arg.partition("=")
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    if params.pop("settings", None):
        params = {**inspect.signature(RunSettings).parameters, **params}
    if name not in params:
        raise SettingsError(
            f"{job.__name__} has no setting '{name}', only {list(params)}"
        )
    param_type = params[name].annotation
    if param_type in (str, str | None):
        return name, value
    try:
        return name, (
            param_type.fromisoformat(value)
            if param_type in (date, datetime)
            else json.loads(value)
        )
    except ValueError as error:
        raise SettingsError(f"Cannot read setting '{name}': {error}") from error
