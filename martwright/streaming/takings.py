"""Incrementally aggregate daily revenue per store from a stream of staged sales.

Sales can arrive over a year late and must still be counted, so no watermark could finalize a day.
The totals are stored in a table instead of in streaming state. The table is partitioned by date,
and each micro-batch overwrites only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import TOTAL_TYPE, total
from martwright.functions.parsing import all_values_present, values
from martwright.model.retail import DATE, SOURCE_BY_NAME, STORE
from martwright.model.spec import ARRIVAL, names
from martwright.sources.catalog import read_staging
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, Warehouse
from martwright.streaming.backfill import BATCHES, backfill
from martwright.streaming.sink import start_stream

DAILY_STORE_REVENUE = "daily_store_revenue"
LATE_AFTER_DAYS = 30

_SOURCES = [
    *STORE.key_sources,
    SOURCE_BY_NAME["sale_date"],
    SOURCE_BY_NAME["sale_total_price"],
]
_KEY = ["store_name", "city", "full_date"]
_SCHEMA = f"""store_name string, city string, full_date date,
    sales_count bigint, revenue {TOTAL_TYPE}, late_sales bigint"""


def stream_daily_store_revenue(
    spark: SparkSession, folder: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream the staged sales into daily totals per store and return the totals."""
    staged_df = read_staging(spark, folder).select(
        ARRIVAL, "landed_at", *names(_SOURCES)
    )
    return backfill(keep_takings, staged_df, ARRIVAL, out, batches).read(
        DAILY_STORE_REVENUE
    )


def keep_takings(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges sales into daily store totals. Batches may arrive out of order."""
    with warehouse.change() as txn:
        txn.create(DAILY_STORE_REVENUE, _SCHEMA)
    return start_stream(sales, warehouse, "takings", _merge_batch, every)


def _merge_batch(draft: Transaction, arrived: DataFrame) -> None:
    is_late = datediff(col("landed_at").cast("date"), "full_date") > LATE_AFTER_DAYS
    batch_totals_df = materialize(
        arrived.filter(
            all_values_present([*STORE.naming_sources, *DATE.naming_sources])
        )
        .select(*values(_SOURCES), "landed_at")
        .toDF(*_KEY, "amount", "landed_at")
        .groupBy(*_KEY)
        .agg(
            count("*").alias("sales_count"),
            total("amount").alias("revenue"),
            count_if(is_late).alias("late_sales"),
        )
    )
    partition_col = col("full_date").cast("string")
    affected_dates = [
        date for (date,) in batch_totals_df.select(partition_col).distinct().collect()
    ]
    merged_df = (
        draft.read_parts(DAILY_STORE_REVENUE, affected_dates)
        .unionByName(batch_totals_df)
        .groupBy(*_KEY)
        .agg(
            F.sum("sales_count").alias("sales_count"),
            total("revenue").alias("revenue"),
            F.sum("late_sales").alias("late_sales"),
        )
    )
    draft.replace_parts(
        DAILY_STORE_REVENUE, merged_df, partition_col, "store_name", "city"
    )
