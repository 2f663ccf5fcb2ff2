"""Registry of the built-in queries and file jobs that the CLI looks up by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.basics import files, groups, python_rules, rows, values
from tallyline.plans.contacts import directory
from tallyline.plans.contacts import queries as contact_queries
from tallyline.plans.measurements import queries as measurement_queries
from tallyline.plans.measurements import reports as measurement_reports
from tallyline.plans.sales import (
    archive,
    hourly_files,
    upserts,
    validation,
    weekly_jobs,
    weekly_run,
)
from tallyline.plans.sales import queries as sales_queries
from tallyline.plans.staff import checks, master
from tallyline.plans.staff import queries as staff_queries
from tallyline.plans.staff import reports as staff_reports
from tallyline.plans.text import counts, search
from tallyline.plans.text import queries as text_queries
from tallyline.streaming import inboxes
from tallyline.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_DOMAIN_MODULES = [
    sales_queries,
    text_queries,
    staff_queries,
    contact_queries,
    measurement_queries,
    stream_queries,
]
_BASIC_MODULES = [files, rows, groups, values, python_rules]
_JOB_MODULES = [
    weekly_jobs,
    weekly_run,
    validation,
    archive,
    hourly_files,
    upserts,
    counts,
    search,
    staff_reports,
    master,
    checks,
    directory,
    measurement_reports,
    inboxes,
]


def queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions in the query modules, keyed by name."""
    functions = _public_functions(_DOMAIN_MODULES + _BASIC_MODULES)
    return {
        name: query
        for name, query in functions.items()
        if "data_dir" in inspect.signature(query).parameters
    }


def file_jobs() -> dict[str, Callable[..., dict]]:
    """Return the `run_*` entry points, keyed by name without the prefix."""
    functions = _public_functions(_JOB_MODULES)
    return {
        name.removeprefix("run_"): job
        for name, job in functions.items()
        if name.startswith("run_")
    }


def _public_functions(modules: list[ModuleType]) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
