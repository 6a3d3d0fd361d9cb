"""Predefined jobs over the source tables, grouped by dataset.

A job takes a SparkSession and the source table directory and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each job module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import every module in this package and return the registered jobs by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(_JOBS)
