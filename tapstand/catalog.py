"""Discover and inspect the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapstand.plans import (
    audits,
    balancing,
    baselines,
    charts,
    cleaning,
    diagnostics,
    features,
    hypotheses,
    ingest,
    maintenance,
    outcomes,
    prediction,
    profiles,
    revisits,
    training,
    views,
)
from tapstand.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = [
    ingest,
    revisits,
    audits,
    profiles,
    cleaning,
    views,
    features,
    outcomes,
    charts,
    hypotheses,
    maintenance,
    balancing,
    baselines,
    training,
    diagnostics,
    prediction,
    streams,
]


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_output(job: Job) -> bool:
    """Return whether a job writes to its own output directory."""
    return "output_dir" in inspect.signature(job).parameters


def is_incremental(job: Job) -> bool:
    """Return whether this is a streaming job that resumes from its last run."""
    return job.__module__ == streams.__name__


def options(job: Job) -> dict[str, object]:
    """Return a job's scalar and tuple parameter defaults, keyed by parameter name."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if isinstance(parameter.default, int | float | str | tuple)
    }
