"""Tests that approximate aggregations stay within their error bounds."""

import bisect

import pytest

from martwright.plans.summaries import (
    MONTHLY_CUSTOMERS,
    approx_customers_by_period,
    customers_by_period,
)
from martwright.profiling.sketches import (
    approx_column_cardinality,
    approx_heavy_keys,
    approx_sale_quantiles,
)
from martwright.sources.catalog import open_tables
from tests.support.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["given_large", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_in_last_column(approx_rows, exact_rows):
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, count) in zip(approx_rows, exact_rows):
        assert abs(estimate - count) <= max(0.05 * count, 2)


def test_approx_column_cardinality_within_tolerance(spark, folder):
    exact_sql = """
        SELECT column_name, count(nullif(value, '')), count(DISTINCT nullif(value, ''))
        FROM $staged_columns LEFT JOIN $staged_cells USING (column_name)
        GROUP BY column_name
    """
    approx_rows = collect_sorted_rows(approx_column_cardinality(spark, folder))
    assert_close_in_last_column(approx_rows, fetch_sql_rows(folder, exact_sql))


def test_approx_customers_by_period_matches_exact_counts_and_stored_sketches(
    spark, folder, out
):
    exact_sql = """
        SELECT level, date_trunc(level, full_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS level FROM wh_date)
        JOIN wh_fact USING (date_id)
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(approx_customers_by_period(spark, folder, out))
    assert_close_in_last_column(approx_rows, fetch_sql_rows(folder, exact_sql))
    sketches_df = open_tables(spark, out).read(MONTHLY_CUSTOMERS)
    assert_close_in_last_column(
        collect_sorted_rows(customers_by_period(sketches_df)), approx_rows
    )
    assert sketches_df.filter("length(customers) > 17000").isEmpty()


def test_approx_sale_quantiles_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT category_name, list(sale_total_price ORDER BY sale_total_price)
        FROM $filed_sales WHERE sale_total_price IS NOT NULL GROUP BY ALL
    """
    totals_by_category = dict(fetch_sql_rows(folder, exact_sql))
    approx_rows = collect_sorted_rows(approx_sale_quantiles(spark, folder))
    assert [row[:2] for row in approx_rows] == [
        (category, len(totals)) for category, totals in totals_by_category.items()
    ]
    for category, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(totals_by_category[category], estimate) + 1
            max_rank = bisect.bisect_right(totals_by_category[category], estimate)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_heavy_keys_within_tolerance(spark, folder):
    exact_sql = """
        SELECT entity, key[1], key[2], count(*)
        FROM $named_entities WHERE entity <> 'pet' GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(folder, exact_sql)}
    ((total_rows,),) = fetch_sql_rows(folder, "SELECT count(*) FROM staged_sales")
    approx_counts = {
        row[:3]: row[3] for row in collect_sorted_rows(approx_heavy_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.005 * total_rows
