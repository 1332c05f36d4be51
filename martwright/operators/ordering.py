"""Global row numbers, running totals and ranks for data too large to sort in a single task.

Rows are range-partitioned. Each partition is computed independently, then offset by the totals of
the preceding partitions. The partitions are materialized between these steps, because range
boundaries are sampled and would change if recomputed.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from martwright.operators.lookup import lookup
from martwright.operators.sizing import is_broadcastable
from martwright.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_MAX_BIGINT = 2**63 - 1
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Order, name: str, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based row number in the given order as the bigint column `name`, using one shuffle.

    Args:
        bounded_by: a table at least as large as `df`, such as the dimension it is aggregated by.
            If it is within the broadcast threshold, rows are numbered in a single task without
            being materialized.
    """
    if bounded_by is not None and is_broadcastable(bounded_by):
        return df.withColumn(
            name, row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    local_row_number = (
        monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) + 1
    )
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        ordered.withColumns({_SLICE: spark_partition_id(), name: local_row_number})
    )
    partition_sizes = partitioned.groupBy(_SLICE).agg(count("*").alias(name))
    return _add_partition_offsets(partitioned, partition_sizes)


def running_totals(
    df: DataFrame, order_by: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each entry in `totals`, including the current row.

    `order_by` must have no ties, and the summed values must be non-null exact numerics.
    """
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .withColumn(_SLICE, spark_partition_id())
        .withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
    )
    sums = [F.sum(value).alias(name) for name, value in totals.items()]
    return _add_partition_offsets(partitioned, partitioned.groupBy(_SLICE).agg(*sums))


def rank_descending(
    df: DataFrame, rank_by: str, row_id: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the rank column `name`: 1 plus the number of rows in the group with a higher `rank_by`.

    The unique column `row_id` lets a large set of tied rows span several partitions.
    """
    numbered = number_rows(df, [*within, desc(rank_by), row_id], "_position")

    def with_min_position(
        target: DataFrame, key: Sequence[str], alias: str
    ) -> DataFrame:
        starts = numbered.groupBy(*key).agg(F.min("_position").alias(alias))
        return lookup(
            target, starts, key, null_safe=True, spread_by=row_id, keys_like=numbered
        )

    ranked = with_min_position(numbered, [*within, rank_by], name)
    if within:
        ranked = with_min_position(ranked, within, "_group_start")
        ranked = ranked.withColumn(name, col(name) - col("_group_start") + 1)
    return ranked.drop("_position", "_group_start")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position` column.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a large group is not
    shuffled in full to one task.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def add_serial_numbers(
    df: DataFrame, ranges: Mapping[str, tuple[int, int]], name: str, max_used: int = 0
) -> tuple[DataFrame, int]:
    """Add `name`: positive, non-consecutive IDs that increase with the integer columns in `ranges`.

    `ranges` maps each column to its (min, max), and the columns must form a unique key. IDs are
    computed arithmetically, so they need no shuffle and are deterministic across task retries. If
    that would consume over an eighth of the bigint range above `max_used`, consecutive row numbers
    are used instead. Returns the DataFrame and an upper bound on the IDs.
    """
    span = math.prod(
        max_value - min_value + 1 for min_value, max_value in ranges.values()
    )
    if span > (_MAX_BIGINT - max_used) // 8:
        numbered = number_rows(df, list(ranges), name)
        return numbered, numbered.count()
    serial = lit(0).cast("bigint")
    for column, (min_value, max_value) in ranges.items():
        serial = serial * (max_value - min_value + 1) + (col(column) - min_value)
    return df.withColumn(name, serial + 1), span


def _add_partition_offsets(
    partitioned: DataFrame, partition_totals: DataFrame
) -> DataFrame:
    """Make per-partition running totals global. `partition_totals` has one row per partition."""
    by_partition = {row[_SLICE]: row for row in partition_totals.collect()}
    preceding_partitions = range(max(by_partition, default=0))
    global_columns = {}
    for name in partition_totals.columns[1:]:
        totals = [
            by_partition[n][name] if n in by_partition else 0
            for n in preceding_partitions
        ]
        data_type = partitioned.schema[name].dataType.simpleString()
        offsets = ", ".join(str(offset) for offset in accumulate(totals, initial=0))
        global_columns[name] = expr(
            f"CAST(`{name}` + array({offsets})[{_SLICE}] AS {data_type})"
        )
    return partitioned.withColumns(global_columns).drop(_SLICE)
