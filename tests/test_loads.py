"""Tests for loading staged records into dimension and fact tables."""

import pytest

from martwright.model import retail
from martwright.model.spec import Attribute, ForeignKey, SourceColumn, Table
from martwright.plans.loader import VALUE_FAULTS
from martwright.plans.loads import (
    load_dim_customer,
    load_fact_sales,
    load_with_ancestors,
)
from martwright.sources.catalog import open_tables
from martwright.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_sale, make_staged_rows

CASES = {
    "repeated": [make_sale(), make_sale()],
    "age comes later": [
        make_sale(customer_email="late@example.com", customer_age=age)
        for age in ("", "40")
    ],
    "both blank cities": [
        make_sale(store_name="Web", store_city=city) for city in (None, "")
    ],
    "no customer": [make_sale(customer_email="", seller_email="only@example.org")],
    "no breed": [make_sale(customer_pet_name="Stray", customer_pet_breed=None)],
    "never supplied": [make_sale(product_name="Ghost", supplier_name="")],
    "supplied later": [
        make_sale(product_name="Ball", supplier_name=None, product_price="1"),
        make_sale(product_name="Ball", product_price="1.005", product_rating="4.25"),
    ],
    "refiled": [
        make_sale(product_name="Rope", product_category=category)
        for category in ("Toy", "Gear")
    ],
    "one day spelt twice": [
        make_sale(sale_date=day) for day in ("4/5/2024", "04/05/2024")
    ],
    "unreadable day": [make_sale(sale_date="2/30/2024")],
    "unknown revenue": [make_sale(product_name="Gift", sale_total_price="")],
    "partial names": [
        make_sale(customer_email=" ", customer_last_name=None),
        make_sale(customer_email="Ann@example.com", customer_last_name=""),
    ],
}
RECORDS = make_staged_rows(
    *(record | {"id": case} for case, sales in CASES.items() for record in sales)
)


def test_invalid_values_are_reported_once_without_failing_load(spark, extract, out):
    input_dir = extract(
        staged_sales=make_staged_rows(
            make_sale(customer_age="old", customer_postal_code="9" * 21)
        )
    )
    for _ in range(2):
        customers_df = load_dim_customer(spark, input_dir, out)
        assert collect_sorted_rows(
            customers_df, "customer_id", "age", "postal_code"
        ) == [(1, None, "9" * 21)]
        assert collect_sorted_rows(open_tables(spark, out).read(VALUE_FAULTS)) == [
            (10, "customer_age", "unreadable", "old"),
            (10, "customer_postal_code", "too_long", "9" * 21),
        ]


def test_load_fact_sales_is_idempotent(spark, odd, out):
    first_run_rows = collect_sorted_rows(load_fact_sales(spark, odd, out))
    assert collect_sorted_rows(load_fact_sales(spark, odd, out)) == first_run_rows


def test_loader_supports_custom_dimensional_model(spark, out):
    """Load a sample library schema in which loans reference books and books reference authors."""
    dim_author = Table(
        "dim_author",
        "author_id",
        (Attribute("name", SourceColumn("author")),),
        key=("name",),
    )
    title = Attribute("title", SourceColumn("book"))
    dim_book = Table(
        "dim_book", "book_id", (title, ForeignKey(dim_author)), key=("title",)
    )
    days = Attribute("days", SourceColumn("loan_days", retail.INT))
    fact_loans = Table(
        "fact_loans", "loan_id", (ForeignKey(dim_book, required=True), days)
    )
    staging_df = spark.createDataFrame(
        [
            (1, 1, "Moss", "", "7"),
            (2, 1, "Moss", "Ida", " 14"),
            (3, 1, "Fern", None, "3"),
        ],
        "arrival_no long, file_no long, book string, author string, loan_days string",
    )
    tables = load_with_ancestors(Warehouse(spark, out), staging_df, fact_loans)
    assert collect_sorted_rows(tables.read(dim_book, *dim_book.column_names)) == [
        (2, "Moss", 2)
    ]
    assert collect_sorted_rows(tables.read(fact_loans, *fact_loans.column_names)) == [
        (1, 2, 7),
        (2, 2, 14),
    ]
    assert (
        load_with_ancestors(Warehouse(spark), staging_df, dim_author)
        .read(dim_author)
        .count()
        == 1
    )
