"""The result type returned by jobs."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

_log = logging.getLogger("airshed.jobs")


class JobResult(NamedTuple):
    """A job's output rows and summary metrics for monitoring the run."""

    rows: DataFrame
    summary: dict[str, Any]


def finish_job(job_name: str, rows: DataFrame, **summary: Any) -> JobResult:
    """Log the run summary and return it with the output rows."""
    _log.info("%s: %s", job_name, summary)
    return JobResult(rows, summary)
