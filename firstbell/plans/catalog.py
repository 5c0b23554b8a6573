"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from firstbell.plans import (
    analysis,
    cleaning,
    csv_exchange,
    end_to_end,
    enrichment,
    evaluation,
    ingest,
    modelling,
    quality,
    second_source,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    second_source,
    cleaning,
    csv_exchange,
    quality,
    enrichment,
    end_to_end,
    analysis,
    modelling,
    evaluation,
    streams,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }
