"""Jobs. Each takes a session and a data folder, may publish to an output folder, and returns its result.

A module ``NAME_sql`` restates the jobs of ``NAME`` as plain DuckDB SQL, which the tests compare them with.
"""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.blocks import NoTrainingRows
from sluicebox.sources.tables import require_columns

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


class DataCheckError(RuntimeError):
    """A job found its own intermediate result inconsistent, and stopped before publishing it."""


def check_data(condition: bool, problem: str) -> None:
    """Stop a job when one of its data checks fails."""
    if not condition:
        raise DataCheckError(problem)


def model_job(columns: str) -> Callable[[Job], Job]:
    """Declare the result of a job that fits a model. With nothing to learn from, it warns and returns no rows."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return require_columns(
                    job(spark, *args, **kwargs), columns, job.__name__
                )
            except NoTrainingRows:
                log.warning("%s has no rows to learn from", job.__name__)
                return spark.createDataFrame([], columns)

        return run

    return decorate
