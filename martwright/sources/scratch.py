"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss and gives the query planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.filesystem import Location

_short_lived: ContextVar[list[Location]] = ContextVar("short_lived_scratch")


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='martwright-')}"


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty scratch folder that is deleted when the application exits.

    Inside `short_lived_scratch`, it is deleted when the block exits instead, unless `lasting`
    is true.
    """
    folder = Location(
        spark, f"{_get_shared_folder(spark)}/martwright-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    if not lasting:
        _short_lived.get([]).append(folder)
    return str(folder)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in this block. Required for long-running jobs."""
    created_folders: list[Location] = []
    token = _short_lived.set(created_folders)
    try:
        yield
    finally:
        _short_lived.reset(token)
        for folder in created_folders:
            folder.remove_temporary_folder()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with short_lived_scratch():
        return materialize(build(), folder)


def release_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder from `create_scratch_folder` that is no longer read. No-op for other paths."""
    Location(spark, folder).remove_temporary_folder()
