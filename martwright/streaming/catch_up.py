"""Bring an existing warehouse up to date from all sources using streaming and batch loads."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from martwright.functions.money import total
from martwright.model.retail import SALES, STAGING, TABLES
from martwright.model.spec import ARRIVAL
from martwright.plans.build import load_imported
from martwright.plans.imports import delivered, import_all
from martwright.plans.incremental import init_working_copy
from martwright.plans.loader import Batch, load_and_report
from martwright.quality.tracing import staged_outcomes
from martwright.sources.extract import Extract
from martwright.streaming.backfill import replay
from martwright.streaming.loads import keep_warehouse, unseen


def catch_up_warehouse(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    stream_fraction: float = 0.5,
) -> DataFrame:
    """Load an extract's pending sales and delivered files into a copy of its warehouse.

    A stream loads the first `stream_fraction` of the staged sales and stops. A batch load then runs
    over all staged sales, and finally the files are imported and loaded. Each step commits
    separately and skips records already in the ledger, so the job is idempotent and can be rerun
    after a failed or complete run.

    Returns row counts and total amounts by `source` (`stored`, `staged` or `delivered`), file and
    `outcome` (`loaded`, `quarantined` or `dropped`). Only delivered records are quarantined.
    """
    extract = Extract(spark, folder)
    staged_df = extract.read(STAGING)
    warehouse = init_working_copy(extract, TABLES, out)

    (cutoff,) = staged_df.agg(
        percentile_approx(ARRIVAL, float(stream_fraction))
    ).first()
    streaming_job = partial(keep_warehouse, name=f"catch-up-{uuid.uuid4().hex}")
    replay(
        streaming_job,
        staged_df.filter(col(ARRIVAL) <= cutoff),
        ARRIVAL,
        warehouse,
        batches=1,
    )
    with warehouse.change() as txn:
        txn.append(STAGING, unseen(txn, staged_df))
        load_and_report(txn, Batch.of(txn, staged_df), TABLES)
    with warehouse.change() as txn:
        import_all(txn, delivered(spark, folder))
        load_imported(txn, strict=False)

    source_expr = "if(record_no IS NULL, 'staged', 'delivered') AS source"
    existing_df = txn.read(SALES).filter(col(ARRIVAL).isNull())
    return (
        staged_outcomes(txn)
        .selectExpr(source_expr, "file_no", "outcome", "amount")
        .union(
            existing_df.selectExpr("'stored'", "NULL", "'loaded'", "sale_total_price")
        )
        .groupBy("source", "file_no", "outcome")
        .agg(count("*").alias("row_count"), total("amount").alias("amount"))
    )
