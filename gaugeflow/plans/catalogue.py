"""Registry of jobs by name, with lookup of their reference SQL queries."""

import importlib
import inspect
from collections.abc import Callable
from importlib.util import find_spec

from pyspark.sql import DataFrame

from gaugeflow.plans import (
    charts,
    cleaning,
    full_run,
    hydrology,
    ingest,
    learning,
    quality,
    replay,
    reports,
    revisions,
    series,
    steps,
    streams,
)

Job = Callable[..., DataFrame]

AREAS = (
    full_run,
    ingest,
    replay,
    cleaning,
    reports,
    charts,
    quality,
    revisions,
    series,
    hydrology,
    learning,
    streams,
    steps,
)

JOBS: dict[str, Job] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def sql_for(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default settings, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
