"""Predefined jobs that run on a directory of input tables.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
tables or models also take an ``output_dir``, which defaults to a temporary directory that exists
for the lifetime of the application. Run ``python -m gistmill list`` to list all jobs.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gistmill.plans import corpus, forum, models, streams, texts


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: job
        for module in (texts, corpus, forum, streams, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
