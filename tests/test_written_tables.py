"""Tests for the warehouse tables written by repair, data quality and export jobs."""

import math

import pytest

from martwright.functions.money import total
from martwright.model.retail import (
    CATEGORY,
    CUSTOMER,
    PET,
    PRODUCT,
    SALES,
    STORE,
    SUPPLIER,
)
from martwright.plans.marts import WIDE_SALES, export_wide_sales
from martwright.plans.repairs import compact_tables
from martwright.sources.catalog import open_tables
from martwright.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows

MISSING_REFERENCE_COLUMNS = ("column_name", "missing_id")


def test_compaction_merges_small_files(spark, out):
    with Warehouse(spark, out).change() as txn:
        for start in range(0, 60, 20):
            txn.append("numbers", spark.range(start, start + 20, 1, 10))
    compact_tables(spark, out, out)
    compacted_df = open_tables(spark, out).read("numbers")
    assert collect_sorted_rows(compacted_df) == [(n,) for n in range(60)]
    assert len(compacted_df.inputFiles()) < 10


def test_export_replaces_previous_export_and_is_queryable_by_name(
    spark, given, odd, out
):
    for input_dir in (given, odd):
        export_wide_sales(spark, input_dir, out)
    exported_total = spark.sql(f"SELECT sum(sale_total_price) FROM {WIDE_SALES}")
    facts = open_tables(spark, odd).read(SALES)
    assert collect_sorted_rows(exported_total) == collect_sorted_rows(
        facts.select(total("sale_total_price"))
    )
    assert open_tables(spark, out).read(WIDE_SALES).count() == facts.count()
