"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from tabseries.plans import apps, businesses, credit, crops, poll, prizes, pulls
from tabseries.plans.coins import (
    features,
    forecast,
    identity,
    loading,
    market,
    reports,
    series,
    serving,
    validation,
)

Job = Callable[..., DataFrame]

MODULES = (
    loading,
    series,
    reports,
    features,
    market,
    forecast,
    identity,
    serving,
    validation,
    apps,
    businesses,
    credit,
    crops,
    poll,
    prizes,
    pulls,
)

JOBS: dict[str, Job] = {job.__name__: job for module in MODULES for job in module.JOBS}


def get_reference_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query for a job with default options, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )
