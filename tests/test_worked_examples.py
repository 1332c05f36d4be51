"""Tests for job boundary conditions, using small inputs with hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.jobs import discover_jobs
from martwright.model.retail import CUSTOMER, PET, SALES, STORE
from martwright.plans.removals import UNMATCHED_RECALLS
from martwright.sources.catalog import open_tables
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_sale, make_staged_rows

JOBS = discover_jobs()


@pytest.fixture
def run(spark, extract):
    return lambda job_name, **tables: JOBS[job_name](spark, extract(**tables))


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def make_date_rows(*day_offsets):
    """Build date dimension rows where date_id is the number of days before 2023-12-31."""
    return rows(
        "date_id full_date",
        *((n, date(2023, 12, 31) - timedelta(n)) for n in day_offsets),
    )


def make_priced_sales(*days_and_prices):
    return make_staged_rows(
        *(
            make_sale(sale_date=f"1/{day}/2024", product_price=price)
            for day, price in days_and_prices
        )
    )


def test_rejected_sale_reports_first_rejection_reason(run):
    sales = make_staged_rows(
        make_sale(),
        make_sale(supplier_name="", sale_total_price="2.005"),
        make_sale(sale_date="2/30/2024", customer_email=None),
        make_sale(customer_email="", seller_email=""),
        make_sale(seller_email=None, sale_total_price="ten"),
        make_sale(product_name="Ghost", product_category="", store_name=""),
        make_sale(store_name=None),
    )
    assert collect_sorted_rows(run("reconcile_load", staged_sales=sales)) == [
        ("loaded", 2, Decimal("12.01")),
        ("no_customer", 1, 10),
        ("no_date", 1, 10),
        ("no_product", 1, 10),
        ("no_seller", 1, None),
        ("no_store", 1, 10),
    ]


def test_key_conflicts_compare_raw_text_and_round_trips_compare_parsed_values(run):
    sales = make_staged_rows(
        make_sale(),
        make_sale(product_price="5", customer_age="31", product_category="Toys"),
        make_sale(customer_age="", store_phone=None),
    )
    conflicts = run("key_conflicts", staged_sales=sales).filter("conflicting_keys > 0")
    assert collect_sorted_rows(conflicts) == [
        ("customer", "customer_age", 1, 1),
        ("product", "product_category", 1, 1),
        ("product", "product_price", 1, 1),
    ]
    diffs = run("round_trip_differences", staged_sales=sales).filter(
        "sales_differing > 0"
    )
    assert collect_sorted_rows(diffs) == [
        ("customer", "customer_age", 3, 2),
        ("product", "product_category", 3, 1),
        ("store", "store_phone", 3, 1),
    ]


def test_reverted_price_starts_new_version(run):
    sales = make_priced_sales(
        (9, "5"), (1, "5.00"), (2, "5"), (4, "7"), (4, "6"), (5, "n/a")
    )
    history = run("product_price_history", staged_sales=sales)
    assert collect_sorted_rows(
        history, "version", "price", "valid_from", "valid_to"
    ) == [
        (1, 5, date(2024, 1, 1), date(2024, 1, 4)),
        (2, 6, date(2024, 1, 4), date(2024, 1, 9)),
        (3, 5, date(2024, 1, 9), None),
    ]


def test_missing_price_is_filled_with_latest_price_as_of_sale_date(run):
    sales = make_priced_sales(
        (1, ""), (3, None), (3, "7"), (3, "8"), (4, "n/a"), (5, "9")
    )
    filled_prices = run("fill_missing_prices", staged_sales=sales)
    expected = [(10, None, None), (20, 8, 40), (50, 8, 40)]
    assert (
        collect_sorted_rows(filled_prices, "arrival_no", "price", "source_arrival_no")
        == expected
    )


def test_blank_postal_code_does_not_start_new_address_version(run):
    postal_codes = enumerate(["111", "", "111", "222"], 1)
    sales = make_staged_rows(
        *(
            make_sale(sale_date=f"1/{day}/2024", customer_postal_code=code)
            for day, code in postal_codes
        )
    )
    history = run("customer_address_history", staged_sales=sales)
    assert collect_sorted_rows(history, "postal_code", "valid_to") == [
        ("111", date(2024, 1, 4)),
        ("222", None),
    ]


def test_stock_is_forward_filled_for_months_without_readings(run):
    readings = [
        ("1/9/2024", "7"),
        ("1/9/2024", "0"),
        ("1/2/2024", "9"),
        ("3/1/2024", "-4"),
    ]
    readings.append(("4/1/2024", ""))
    sales = make_staged_rows(
        *(make_sale(sale_date=day, product_quantity=stock) for day, stock in readings)
    )
    assert collect_sorted_rows(run("monthly_stock_snapshot", staged_sales=sales)) == [
        ("Kibble", "Acme", date(2024, 1, 1), 0, date(2024, 1, 9), 3, None),
        ("Kibble", "Acme", date(2024, 2, 1), 0, date(2024, 1, 9), 0, 0),
        ("Kibble", "Acme", date(2024, 3, 1), -4, date(2024, 3, 1), 1, -4),
    ]


def test_abc_class_changes_when_preceding_revenue_share_reaches_threshold(run):
    revenues = enumerate(map(Decimal, [80, 15, 5, 0]))
    abc_classes = run(
        "product_abc_classes",
        wh_fact=rows(
            "sale_id product_id sale_total_price",
            *((n, n, revenue) for n, revenue in revenues),
        ),
        wh_product=rows("product_id", *zip(range(4))),
    )
    assert collect_sorted_rows(abc_classes, "product_id", "abc_class") == [
        (0, "A"),
        (1, "B"),
        (2, "C"),
    ]


def test_product_is_unsold_at_365_days_without_sales(run):
    unsold_products = run(
        "unsold_products",
        wh_date=make_date_rows(0, 364, 365),
        wh_fact=rows("sale_id product_id date_id", *((n, n, n) for n in (0, 364, 365))),
        wh_product=rows("product_id", *zip([0, 364, 365, 999])),
    )
    assert collect_sorted_rows(unsold_products, "product_id", "last_sold") == [
        (365, date(2022, 12, 31)),
        (999, None),
    ]


def test_detects_resent_files_regardless_of_record_order(run):
    ids_by_file = {1: "ab", 2: "ba", 3: "abb", 4: "ab"}
    sales = make_staged_rows(
        *(
            make_sale(file_no=n, id=record_id)
            for n, ids in ids_by_file.items()
            for record_id in ids
        )
    )
    assert collect_sorted_rows(run("resent_files", staged_sales=sales)) == [
        (2, 1, 2, 20),
        (4, 1, 2, 20),
    ]


def test_stale_values_include_categories_and_pets(run):
    staleness_report = run(
        "stale_dimension_values",
        staged_sales=make_staged_rows(
            make_sale(product_category="Toys"),
            make_sale(),
            make_sale(product_category=""),
        ),
        wh_category=rows("category_id category_name pet_category", (1, "Toys", "Cats")),
        wh_product=rows(
            "product_id product_name brand category_id", (1, "Kibble", "Acme", 1)
        ),
        wh_customer=rows("customer_id email", (1, "ann@example.com")),
        wh_pet=rows("pet_id customer_id pet_name type_id", (1, 1, "Tom", 1)),
        wh_pet_trait=rows("trait_id trait_kind trait_name", (1, "type", "cat")),
    ).collect()
    counts = {
        row.attribute: (row.members_compared, row.members_outdated)
        for row in staleness_report
    }
    assert len(staleness_report) == 34
    assert counts["category_name"] == counts["breed_name"] == (1, 1)
    assert counts["pet_category"] == counts["type_name"] == (1, 0)


def test_retraction_removes_only_recalled_sales_and_is_idempotent(spark, extract, out):
    input_dir = extract(
        wh_fact=rows("sale_id", *zip(range(4))),
        fact_sources=rows("sale_id file_no", (0, 7), (1, 8), (2, None), (9, 5)),
        file_recalls=rows("recall_no file_no", (4, 7), (2, 7), (1, None), (3, 5)),
    )
    expected = [
        (0, 7, True, 2),
        (1, 8, False, None),
        *((n, None, False, None) for n in (2, 3)),
    ]
    files_by_run = []
    for _ in range(2):
        sales = JOBS["retract_file"](spark, input_dir, out)
        assert (
            collect_sorted_rows(sales, "sale_id", "file_no", "retracted", "recall_no")
            == expected
        )
        files_by_run.append(open_tables(spark, out).read(SALES).inputFiles())
    assert files_by_run[0] == files_by_run[1]
    assert collect_sorted_rows(
        open_tables(spark, out).read(UNMATCHED_RECALLS, "recall_no")
    ) == [(1,), (3,)]


def test_customers_are_erased_from_all_files_at_730_days_inactive(spark, extract, out):
    names_by_id = {0: "today", 729: "lately", 730: "gone", 9: "ann"}
    customers = [
        (n, f"{name}@example.com", 40, "NZ") for n, name in names_by_id.items()
    ]
    pets = [(1, 730, "gone"), (2, 730, "gone"), (3, 9, "Tom")]
    input_dir = extract(
        staged_sales=make_staged_rows(make_sale()),
        wh_date=make_date_rows(0, 729, 730),
        wh_fact=rows("sale_id customer_id date_id", *((n, n, n) for n in names_by_id)),
        wh_customer=rows("customer_id email age country", *customers),
        wh_pet=rows("pet_id customer_id pet_name", *pets),
    )
    erase_customers = JOBS["erase_inactive_customers"]
    erased_rows = collect_sorted_rows(
        erase_customers(spark, input_dir, out).filter("erased")
    )
    assert erased_rows == [(730, None, None, None, "erased-730", "NZ", None, True, 2)]
    assert not any(
        "gone" in str(pq.read_table(path)) for path in Path(out).rglob("*.parquet")
    )

    tables_before = open_tables(spark, out)
    erase_customers(spark, out, out)
    for table in (CUSTOMER, PET, SALES):
        assert collect_sorted_rows(
            open_tables(spark, out).read(table)
        ) == collect_sorted_rows(tables_before.read(table))


def test_blank_rate_is_computed_per_landing_month(run):
    landed_in_april = {"landed_at": datetime(2024, 4, 1)}
    sales = make_staged_rows(
        make_sale(),
        make_sale(**landed_in_april),
        make_sale(store_phone="", **landed_in_april),
    )
    drift = run("blank_rate_drift", staged_sales=sales).filter(
        "column_name = 'store_phone'"
    )
    assert collect_sorted_rows(drift, "blank_share") == [(0,), (0.5,)]
