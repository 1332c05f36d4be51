"""Backfill a streaming job by replaying a stored table as a stream."""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.frames import run_concurrently
from martwright.operators.sizing import estimated_bytes
from martwright.sources.filesystem import Location
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.warehouse import Snapshot, Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], StreamingQuery]

BATCHES = 3
BATCH_BYTES = 64 * 2**30
# Small row groups keep reads parallel: a row group cannot be split across tasks, and a range of
# a sorted table is written to few files.
ROW_GROUP_BYTES = 16 * 2**20


def backfill(
    job: StreamingJob,
    df: DataFrame,
    order_col: str,
    out: str | None = None,
    batches: int = BATCHES,
) -> Snapshot:
    """Replay `df` through `job` into a new warehouse at `out` and return the final snapshot."""
    warehouse = Warehouse(df.sparkSession, out)
    if warehouse.snapshot().table_names:
        raise ValueError(
            f"{out} holds tables already, and a backfill could count rows twice"
        )
    replay(job, df, order_col, warehouse, batches)
    return warehouse.snapshot()


def replay(
    job: StreamingJob,
    df: DataFrame,
    order_col: str,
    warehouse: Warehouse,
    batches: int = BATCHES,
) -> None:
    """Stream `df` through `job` in consecutive ranges of the integer column `order_col`.

    Uses at least `batches` ranges, and more if needed to keep each near `BATCH_BYTES`. The ranges
    are written concurrently, since each may span only a few input splits, then moved to a landing
    directory one at a time. The job stops after each range and resumes from its checkpoint.
    """
    spark = df.sparkSession
    pending = create_scratch_folder(spark)
    landing = create_scratch_folder(spark)
    stream_df = spark.readStream.schema(df.schema).parquet(
        landing, recursiveFileLookup=True
    )
    num_batches = max(batches, math.ceil(estimated_bytes(df) / BATCH_BYTES))
    range_filters = dict(enumerate(_build_range_filters(df, order_col, num_batches)))

    def write_batch(index: int) -> None:
        writer = df.filter(range_filters[index]).write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.parquet(f"{pending}/{index}")

    run_concurrently(spark, [partial(write_batch, index) for index in range_filters])
    for index in range_filters:
        Location(spark, f"{pending}/{index}").move_to(
            Location(spark, f"{landing}/{index}")
        )
        job(stream_df, warehouse).awaitTermination()


def _build_range_filters(df: DataFrame, order_col: str, count: int) -> list[Column]:
    """Return filters that split `df` into roughly equal ranges, or one filter if it is empty."""
    quantiles = df.approxQuantile(
        order_col, [n / count for n in range(1, count + 1)], 0.03 / count
    )
    is_above = [
        lit(True),
        *(col(order_col) > int(q) for q in quantiles[:-1]),
        lit(False),
    ]
    return [
        above_lower & ~above_upper for above_lower, above_upper in pairwise(is_above)
    ]
