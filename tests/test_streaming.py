"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright.model.retail import CUSTOMER, SALES, STAGING, STAGING_SCHEMA
from martwright.plans.repairs import compact_tables
from martwright.sources.catalog import read_staging
from martwright.sources.warehouse import Transaction, Warehouse
from martwright.statements import get_job_statement
from martwright.streaming.backfill import backfill
from martwright.streaming.loads import stream_dim_customer
from martwright.streaming.sink import start_stream
from martwright.streaming.takings import (
    DAILY_STORE_REVENUE,
    keep_takings,
    stream_daily_store_revenue,
)
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.extracts import make_sale, make_staged_rows


@pytest.fixture
def arriving(spark, extract, tmp_path):
    """Provide a function that appends staging rows to a landing directory and returns a stream over it."""
    landing_dir = str(tmp_path / "landing")

    def append_and_read_stream(rows):
        read_staging(spark, extract(staged_sales=rows)).write.mode("append").parquet(
            landing_dir
        )
        return spark.readStream.schema(STAGING_SCHEMA).parquet(landing_dir)

    return append_and_read_stream


@pytest.mark.parametrize("batches", [1, 5])
def test_streamed_customers_match_batch_load(spark, odd, batches):
    customers = stream_dim_customer(spark, odd, batches=batches)
    assert collect_sorted_rows(customers.drop("customer_id")) == fetch_sql_rows(
        odd,
        """
        SELECT customer.* EXCLUDE (customer_id), arrival_no
        FROM $staged_customers AS customer JOIN $first_customers ON customer_email = email
        """,
    )
    ids = collect_sorted_rows(customers, "customer_id")
    assert len(set(ids)) == len(ids) and min(ids) > (0,)


def test_daily_revenue_is_independent_of_batching(spark, odd, out):
    expected = fetch_sql_rows(odd, get_job_statement(stream_daily_store_revenue))
    reversed_sales = read_staging(spark, odd).selectExpr(
        "*", "-arrival_no AS backwards"
    )
    tables = backfill(keep_takings, reversed_sales, "backwards", out, batches=4)
    assert collect_sorted_rows(tables.read(DAILY_STORE_REVENUE)) == expected
    with pytest.raises(ValueError, match="holds tables already"):
        backfill(keep_takings, reversed_sales, "backwards", out)


def test_late_sale_rewrites_only_its_date_partition(spark, arriving, out):
    warehouse = Warehouse(spark, out)
    files_by_run = []
    for days in (["3/1/2024", "3/2/2024", "3/3/2024"], ["3/2/2024"]):
        sales = make_staged_rows(*(make_sale(sale_date=day) for day in days))
        keep_takings(arriving(sales), warehouse).awaitTermination()
        files_by_run.append(
            set(warehouse.snapshot().read(DAILY_STORE_REVENUE).inputFiles())
        )
    assert [file.split("/")[-2] for file in files_by_run[0] ^ files_by_run[1]] == [
        "part=2024-03-02"
    ] * 2


def test_backfill_batch_count_scales_with_input_size(spark, monkeypatch):
    batch_sizes = []

    def record_batch_sizes(stream, warehouse):
        return start_stream(
            stream,
            warehouse,
            "sizes",
            lambda _, batch_df: batch_sizes.append(batch_df.count()),
        )

    monkeypatch.setattr("martwright.streaming.backfill.BATCH_BYTES", 8 * 200)
    backfill(record_batch_sizes, spark.range(1000), "id", batches=2)
    assert sum(batch_sizes) == 1000 and batch_sizes == pytest.approx([200] * 5, abs=15)


@pytest.mark.parametrize("target", ["warehouse", "copy"])
def test_stream_resumes_after_compaction(spark, arriving, out, tmp_path, target):
    sales = make_staged_rows(make_sale(), make_sale(sale_date="1/1/2024"))
    compacted_dir = str(tmp_path / target)
    keep_takings(arriving(sales), Warehouse(spark, out)).awaitTermination()
    assert compact_tables(spark, out, compacted_dir).collect() == [
        (DAILY_STORE_REVENUE, 2)
    ]
    warehouse = Warehouse(spark, compacted_dir)
    keep_takings(arriving(sales[:1]), warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.snapshot().read(DAILY_STORE_REVENUE, "sales_count")
    ) == [(1,), (2,)]


def test_failed_batch_is_applied_exactly_once_on_retry(
    spark, arriving, out, monkeypatch
):
    warehouse = Warehouse(spark, out)
    stream = arriving(make_staged_rows(make_sale(), make_sale()))
    original_replace_parts = Transaction.replace_parts
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Transaction,
            "replace_parts",
            lambda *args: original_replace_parts(*args) or 1 / 0,
        )
        keep_takings(stream, warehouse).awaitTermination()
    assert warehouse.snapshot().read(DAILY_STORE_REVENUE).isEmpty()

    keep_takings(stream, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.snapshot().read(DAILY_STORE_REVENUE, "sales_count")
    ) == [(2,)]


def test_committed_batch_is_skipped_on_replay(spark, arriving, out):
    warehouse = Warehouse(spark, out)
    stream = arriving(make_staged_rows(make_sale(), make_sale()))
    keep_takings(stream, warehouse).awaitTermination()
    # Simulate a crash just before Spark records the batch in the checkpoint's commit log.
    for commit_file in Path(out).glob("_streams/*/commits/*"):
        commit_file.unlink()

    replay_query = keep_takings(stream, warehouse)
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == 0
    assert collect_sorted_rows(
        warehouse.snapshot().read(DAILY_STORE_REVENUE, "sales_count")
    ) == [(2,)]
