"""Reference implementations of the jobs in DuckDB SQL.

Each SQL file is named after its job and stored next to the job's module. The queries favor clarity
over performance, and serve both as documentation and as an independent check in the tests. They
expect each input table to be registered as a view of the same name.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

from beaconframe.jobs import FolderJob


def has_sql(job: FolderJob) -> bool:
    is_in_package = "." in job.__module__
    return is_in_package and _get_sql_file(job).is_file()


def load_job_sql(job: FolderJob) -> str:
    """Return a job's reference query, prefixed with the shared SQL definitions it depends on."""
    shared_sql = (files("beaconframe.catalog") / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{_get_sql_file(job).read_text(encoding='utf-8')})"


def _get_sql_file(job: FolderJob) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
