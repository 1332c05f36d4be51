"""Tests that a backfill reads in parallel and scans each batch only once."""

from martwright.model.retail import SALES, STAGING
from martwright.sources.catalog import read_staging
from martwright.sources.warehouse import Warehouse
from martwright.streaming.backfill import backfill, replay
from martwright.streaming.loads import keep_warehouse
from martwright.streaming.sink import start_stream
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_sale, make_staged_rows


def test_backfill_splits_single_input_partition_across_tasks(spark):
    partition_counts = []

    def record_partition_count(_, batch_df):
        partition_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )

    def job(stream, warehouse):
        return start_stream(stream, warehouse, "tasks", record_partition_count)

    source_df = spark.range(0, 800_000, 1, 2).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    backfill(job, source_df, "id", batches=2)
    assert len(partition_counts) == 2 and min(partition_counts) >= 3


def test_replay_reads_batch_once_and_skips_processed_sales(spark, extract):
    warehouse, queries = Warehouse(spark), []

    def job(stream, warehouse):
        queries.append(keep_warehouse(stream, warehouse, name=f"run-{len(queries)}"))
        return queries[-1]

    sales = make_staged_rows(make_sale(), make_sale(), make_sale())
    for rows in (sales[:2], sales):
        replay(
            job,
            read_staging(spark, extract(staged_sales=rows)),
            "arrival_no",
            warehouse,
            1,
        )
    assert [
        sum(progress["numInputRows"] for progress in query.recentProgress)
        for query in queries
    ] == [2, 3]
    for table in (STAGING, SALES):
        assert collect_sorted_rows(warehouse.snapshot().read(table, "arrival_no")) == [
            (10,),
            (20,),
            (30,),
        ]
