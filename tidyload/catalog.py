"""Registry of jobs that run on a directory of tables, and their equivalent SQL queries."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidyload.estimates import queries as estimates
from tidyload.incremental import queries as incremental
from tidyload.matching import queries as matching
from tidyload.models import queries as models
from tidyload.plans import queries as plans
from tidyload.plans import step_queries as steps
from tidyload.quality import queries as quality
from tidyload.reports import queries as reports
from tidyload.streaming import queries as streaming
from tidyload.uploads import queries as uploads
from tidyload.warehouse import queries as warehouse

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    steps,
    uploads,
    quality,
    reports,
    warehouse,
    incremental,
    streaming,
    estimates,
    matching,
    models,
)
_COMMON_TABLES_PATH = Path(plans.__file__).with_name("sql") / "common_tables.sql"


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has no exact expected result.

    The queries favor readability over performance. Tests validate each job against its query.
    """
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    if not path.exists():
        return None
    common_sql, job_sql = [
        file.read_text(encoding="utf-8") for file in (_COMMON_TABLES_PATH, path)
    ]
    return f"{common_sql}SELECT * FROM (\n{job_sql})"
