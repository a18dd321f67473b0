"""Every job by name, for the command line and for scheduling tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from emporia.plans import (
    batch_jobs,
    generate_jobs,
    load_jobs,
    maintenance_jobs,
    replay_jobs,
    report_jobs,
    stream_jobs,
    table_jobs,
)

MODULES = (
    report_jobs, maintenance_jobs, table_jobs, batch_jobs, load_jobs, stream_jobs, generate_jobs, replay_jobs
)
# The public functions that these modules define themselves.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
