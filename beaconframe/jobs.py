"""Registry of jobs that can be run by name on a data folder."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from beaconframe import plans, streaming

FolderJob = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, FolderJob] = {}


def folder_job(job: FolderJob) -> FolderJob:
    """Register a function that takes a Spark session and a data folder as a job, and return it unchanged."""
    _JOB_REGISTRY[job.__name__] = job
    return job


def discover_folder_jobs() -> dict[str, FolderJob]:
    """Import all ``plans`` and ``streaming`` modules and return the registered jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
