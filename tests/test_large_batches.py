"""Tests that large batch loads avoid shuffling full-width records."""

import pytest
from pyspark.sql.functions import col, expr

from martwright.model.retail import CUSTOMER, TEXT_COLUMNS
from martwright.plans.ledger import settle
from martwright.plans.loader import Batch, load_tables
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse
from martwright.streaming.loads import unseen
from tests.support.compare import collect_sorted_rows
from tests.support.settings import session_settings
from tests.support.traffic import measure_shuffle_bytes

NUM_ROWS = 20_000


@pytest.fixture
def sales(spark):
    """Yield synthetic sales with incompressible strings and all 2,500 customers in every file."""
    text_exprs = [f"md5(id || '{name}') AS {name}" for name in TEXT_COLUMNS]
    df = spark.range(0, NUM_ROWS, 1, 8).selectExpr("id AS arrival_no", *text_exprs)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        yield materialize(
            df.withColumn("customer_email", expr("string(arrival_no % 2500)"))
        )


@pytest.mark.parametrize("gaps", [[], [7, 9_000]])
def test_large_ledger_lookup_does_not_shuffle_full_records(spark, sales, gaps):
    with Warehouse(spark).change() as txn:
        is_processed = col("arrival_no").between(2, NUM_ROWS - 3) & ~col(
            "arrival_no"
        ).isin(gaps)
        settle(txn, sales.filter(is_processed))
    shuffle_bytes, unprocessed_rows = measure_shuffle_bytes(
        spark, lambda: unseen(txn, sales).collect()
    )
    assert sorted(row.arrival_no for row in unprocessed_rows) == [
        0,
        1,
        *gaps,
        NUM_ROWS - 2,
        NUM_ROWS - 1,
    ]
    assert shuffle_bytes < 100 * NUM_ROWS


def test_dimension_load_shuffles_only_first_full_record_per_key(spark, sales):
    with Warehouse(spark).change() as txn:
        batch = Batch.of(txn, sales)
        shuffle_bytes, _ = measure_shuffle_bytes(
            spark, lambda: load_tables(txn, batch, [CUSTOMER])
        )
    expected = collect_sorted_rows(
        sales.filter("arrival_no < 2500"), "arrival_no", "customer_last_name"
    )
    assert (
        collect_sorted_rows(txn.read(CUSTOMER), "arrival_no", "last_name") == expected
    )
    assert 0 < shuffle_bytes < 80 * NUM_ROWS
