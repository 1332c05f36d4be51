"""Helpers for reshaping DataFrames and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

Item = TypeVar("Item")

_COLUMNS_PER_SCAN = 7


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the lowest `order_by`, which must be unique.

    Uses an aggregate rather than a window to get map-side partial aggregation, so even a heavily
    skewed key shuffles only one row per task.
    """
    value_columns = [
        name for name in df.columns if name not in key and name != order_by
    ]
    first_values = [
        expr(f"min_by(`{name}`, `{order_by}`) AS `{name}`") for name in value_columns
    ]
    return df.groupBy(*key).agg(F.min(order_by).alias(order_by), *first_values)


def chunk_columns(columns: Sequence[Item]) -> list[Sequence[Item]]:
    """Split a list of columns into chunks to be scanned separately.

    Parquet is columnar, so nothing is read twice. The code that Spark generates for one scan of
    fifty columns is too large for the JVM to JIT-compile, and runs at half the speed.
    """
    return [
        columns[n : n + _COLUMNS_PER_SCAN]
        for n in range(0, len(columns), _COLUMNS_PER_SCAN)
    ]


def cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into (column_no, value). Grouping by index is faster than by name."""
    stack_args = [f"{column_no}, `{name}`" for column_no, name in enumerate(columns)]
    return union_all(
        df.selectExpr(f"stack({len(chunk)}, {', '.join(chunk)}) AS (column_no, value)")
        for chunk in chunk_columns(stack_args)
    )


def with_column_names(
    df: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Replace `column_no` with `column_name`. A `left` join adds a row for each missing column."""
    values_sql = ", ".join(
        f"({column_no}, '{name}')" for column_no, name in enumerate(columns)
    )
    labels = df.sparkSession.sql(
        f"VALUES {values_sql} AS labels(column_no, column_name)"
    )
    return labels.join(df, "column_no", how).drop("column_no")


def summarize_each(df: DataFrame, summaries: Iterable[Mapping[str, str]]) -> DataFrame:
    """Return one row per summary, computed in a single pass over `df`.

    A summary maps output column names to SQL aggregates. Unlike an unpivot, this does not
    multiply the input rows, and it returns results even for an empty table.
    """
    struct_args = [
        ", ".join(f"{sql} AS {name}" for name, sql in summary.items())
        for summary in summaries
    ]
    structs = ", ".join(f"struct({args})" for args in struct_args)
    return df.selectExpr(f"array({structs}) AS found").select(inline("found"))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Item]]
) -> list[Item]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
