"""Tests that incremental merges preserve existing rows and are idempotent."""

import pytest
from pyspark.sql.functions import count, lit

from martwright.model.retail import PRODUCT, SALES, STORE, TABLES
from martwright.plans.incremental import (
    append_batch,
    append_new_customers,
    append_new_products,
    upsert_stores,
)
from martwright.plans.summaries import refresh_quarterly_summary
from martwright.sources.catalog import open_tables
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_sale, make_staged_rows


def test_new_facts_use_lowest_surrogate_key_of_duplicate_dimension_rows(
    spark, extract, out
):
    input_dir = extract(
        staged_sales=make_staged_rows(make_sale(store_city="", supplier_name=None)),
        wh_store=[
            {"store_id": store_id, "store_name": "Corner Shop"} for store_id in (9, 4)
        ],
        wh_product=[{"product_id": 6, "product_name": "Kibble", "brand": "Acme"}],
    )
    append_batch(spark, input_dir, out)
    assert collect_sorted_rows(
        open_tables(spark, out).read(SALES, "store_id", "product_id")
    ) == [(4, 6)]


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(
    spark, extract, out
):
    products = [
        {"product_id": 1, "supplier_id": 40},
        {"product_id": 2, "supplier_id": 2**63 - 1},
    ]
    input_dir = extract(staged_sales=make_staged_rows(make_sale()), wh_product=products)
    assert collect_sorted_rows(
        append_new_products(spark, input_dir, out), "supplier_id"
    ) == [(41,)]


def test_append_new_customers_is_idempotent(spark, odd, out):
    expected_df = append_new_customers(spark, odd, out).withColumn("is_new", lit(False))
    assert collect_sorted_rows(
        append_new_customers(spark, odd, out)
    ) == collect_sorted_rows(expected_df)


def test_append_new_products_populates_all_columns_and_is_idempotent(spark, odd, out):
    new_ids_df = append_new_products(spark, odd, out).select("product_id")
    inserted_df = open_tables(spark, out).read(PRODUCT).join(new_ids_df, "product_id")
    assert all(inserted_df.select(*map(count, PRODUCT.column_names)).first())
    assert append_new_products(spark, odd, out).isEmpty()


def test_upsert_stores_is_idempotent(spark, odd, out):
    first_run_rows = collect_sorted_rows(
        upsert_stores(spark, odd, out), *STORE.column_names
    )
    assert set(collect_sorted_rows(upsert_stores(spark, odd, out), "action")) == {
        ("unchanged",)
    }
    assert (
        collect_sorted_rows(open_tables(spark, out).read(STORE, *STORE.column_names))
        == first_run_rows
    )


def test_refresh_quarterly_summary_is_idempotent(spark, odd, out):
    summary_columns = ("year", "quarter", "sales_count", "revenue")
    first_run_rows = collect_sorted_rows(
        refresh_quarterly_summary(spark, odd, out), *summary_columns
    )
    rerun_df = refresh_quarterly_summary(spark, odd, out)
    assert collect_sorted_rows(rerun_df, *summary_columns) == first_run_rows
    assert set(collect_sorted_rows(rerun_df, "added_sales", "action")) == {
        (0, "unchanged")
    }
