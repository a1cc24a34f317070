"""Versioned refresh runs in an output directory. Readers see the latest published run.

Each refresh writes to a new `runs/<number>-<suffix>` directory and marks it as published in its
final step, so failed or in-progress runs are invisible to readers. Older runs remain readable by
path until the storage retention policy removes them.
"""

import uuid

from pyspark.sql import SparkSession

from tillbook.errors import MissingTableError
from tillbook.sources.files import glob_paths
from tillbook.sources.warehouse import Warehouse

PUBLISH_MARKER = "publish"


def create_run(spark: SparkSession, output_dir: str) -> Warehouse:
    """Return an empty warehouse for a new run whose name sorts after all existing runs."""
    run_numbers = [
        int(name.partition("-")[0]) for name in _list_run_names(spark, output_dir)
    ]
    name = f"{max(run_numbers, default=0) + 1:06}-{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, f"{output_dir}/runs/{name}")


def resume_or_create_run(spark: SparkSession, output_dir: str) -> Warehouse:
    """Return the latest run if it is unpublished; otherwise create a new one."""
    for run in _list_runs_newest_first(spark, output_dir)[:1]:
        if not run.has_passed(PUBLISH_MARKER):
            return run
    return create_run(spark, output_dir)


def find_published_run(spark: SparkSession, output_dir: str) -> Warehouse | None:
    """Return the latest published run in `output_dir`, or that directory itself if it is one."""
    runs = [*_list_runs_newest_first(spark, output_dir), Warehouse(spark, output_dir)]
    return next((run for run in runs if run.has_passed(PUBLISH_MARKER)), None)


def require_published_run(spark: SparkSession, output_dir: str) -> Warehouse:
    """Like `find_published_run`, but raise `MissingTableError` if no run is published."""
    run = find_published_run(spark, output_dir)
    if run is None:
        raise MissingTableError(f"{output_dir} holds no complete refresh")
    return run


def _list_runs_newest_first(spark: SparkSession, output_dir: str) -> list[Warehouse]:
    names = sorted(_list_run_names(spark, output_dir), reverse=True)
    return [Warehouse(spark, f"{output_dir}/runs/{name}") for name in names]


def _list_run_names(spark: SparkSession, output_dir: str) -> list[str]:
    return [
        path.rpartition("/")[2]
        for path in glob_paths(spark, f"{output_dir}/runs/[0-9]*-*")
    ]
