"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keywarden.jobs import (
    audits,
    diagnosis,
    dumps,
    estate,
    estimates,
    foreign_keys,
    hierarchies,
    learning,
    primary_keys,
    repairs,
    streams,
    warehouse,
)

Job = Callable[..., DataFrame]

_MODULES = (
    audits,
    warehouse,
    dumps,
    estate,
    primary_keys,
    foreign_keys,
    diagnosis,
    repairs,
    hierarchies,
    streams,
    estimates,
    learning,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
