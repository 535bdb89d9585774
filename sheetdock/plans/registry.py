"""Registry of the jobs and reports that run on a directory of input tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheetdock.plans import (
    deliveries,
    logged_rows,
    promotions,
    runs,
    staged_loads,
    workbooks,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (staged_loads, deliveries, workbooks, logged_rows, promotions, runs)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def get_job_summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
