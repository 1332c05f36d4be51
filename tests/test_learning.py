"""Tests that ML models outperform naive baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from martwright.learning.categories import predict_product_category
from martwright.learning.forecasts import forecast_category_sales
from martwright.learning.recommendations import recommend_products
from martwright.learning.segments import customer_segments
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.odd_rows import make_edge_case_tables

JOBS = [
    customer_segments,
    predict_product_category,
    recommend_products,
    forecast_category_sales,
]
CUSTOMER_RFM_SQL = """
    SELECT
        customer_id,
        max(max(full_date)) OVER () - max(full_date),
        count(*),
        coalesce(sum(sale_total_price), 0)
    FROM wh_fact JOIN wh_date USING (date_id) JOIN wh_customer USING (customer_id)
    GROUP BY customer_id
"""
PRODUCT_CATEGORIES_SQL = "SELECT product_id, category_name FROM wh_product LEFT JOIN wh_category USING (category_id)"
PURCHASES_SQL = """
    SELECT customer_id, product_id, full_date > max(full_date) OVER () - 90
    FROM wh_fact JOIN wh_date USING (date_id)
    JOIN wh_customer USING (customer_id) JOIN wh_product USING (product_id)
"""
DAILY_SALES_SQL = """
    SELECT category_name, full_date, count(*)
    FROM $filed_sales JOIN wh_date USING (date_id) GROUP BY ALL
"""


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result_with_same_schema(spark, empty, odd, job):
    result_df = job(spark, empty)
    assert result_df.isEmpty()
    assert result_df.dtypes == job(spark, odd).dtypes


@pytest.mark.parametrize("job, rows", list(zip(JOBS, [1, 1, 0, 1])))
def test_jobs_handle_single_customer_and_product(spark, extract, job, rows):
    date_rows = make_edge_case_tables(seed=7)["wh_date"]
    input_dir = extract(
        wh_date=[date_rows[0], date_rows[-1]],
        wh_customer=[{"customer_id": 1, "email": "ann@example.com"}],
        wh_category=[{"category_id": 1, "category_name": "Food"}],
        wh_product=[{"product_id": 1, "category_id": 1}],
        wh_fact=[
            {
                "sale_id": i,
                "customer_id": 1,
                "product_id": 1,
                "date_id": date_rows[i]["date_id"],
            }
            for i in (0, -1)
        ],
    )
    assert len(collect_sorted_rows(job(spark, input_dir).dropna())) == rows


def test_segment_clusters_are_compact_and_converged(spark, given_large):
    rows = collect_sorted_rows(customer_segments(spark, given_large))
    assert [row[:4] for row in rows] == fetch_sql_rows(given_large, CUSTOMER_RFM_SQL)

    features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95


def test_segments_include_edge_case_customers(spark, odd, plans_for_large_data):
    assert [
        row[:4] for row in collect_sorted_rows(customer_segments(spark, odd))
    ] == fetch_sql_rows(odd, CUSTOMER_RFM_SQL)


def test_category_predictions_meet_holdout_accuracy_threshold(spark, given_large):
    rows = collect_sorted_rows(predict_product_category(spark, given_large))
    assert [(row[0], row[2]) for row in rows] == fetch_sql_rows(
        given_large, PRODUCT_CATEGORIES_SQL
    )
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}
    assert np.mean([row[2] == row[3] for row in rows if row[1] == "test"]) >= 0.8


def test_holdout_labels_do_not_leak_into_category_predictions(spark, odd, extract):
    tables = make_edge_case_tables(seed=7)
    for product in tables["wh_product"][::5]:
        product["category_id"] = 3
    before_df, after_df = (
        predict_product_category(spark, path) for path in (odd, extract(**tables))
    )
    columns = ("product_id", "predicted_category")
    assert collect_sorted_rows(after_df, *columns) == collect_sorted_rows(
        before_df, *columns
    )


def get_validated_recommendations(spark, input_dir):
    """Validate recommendations and return recommended, training and holdout products by customer."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_holdout in fetch_sql_rows(input_dir, PURCHASES_SQL):
        (holdout if is_holdout else train)[customer].add(product)
    for customer, *recommendation in collect_sorted_rows(
        recommend_products(spark, input_dir)
    ):
        recommendations[customer].append(recommendation)

    candidate_products = set().union(*train.values())
    assert set(recommendations) <= set(train)
    for customer, purchased in train.items():
        expected_count = min(10, len(candidate_products) - len(purchased))
        ranks, products, scores = (
            zip(*recommendations[customer]) if expected_count else ((), (), ())
        )
        assert ranks == tuple(range(1, expected_count + 1))
        assert len((set(products) & candidate_products) - purchased) == expected_count
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
        recommendations[customer] = set(products)
    return recommendations, train, holdout


def test_recommendations_outperform_popularity_baseline(spark, given_large):
    recommendations, train, holdout = get_validated_recommendations(spark, given_large)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    model_hits = baseline_hits = 0
    for customer in set(train) & set(holdout):
        purchased = train[customer]
        baseline = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        model_hits += not holdout[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout[customer].isdisjoint(baseline)
    assert model_hits > 1.1 * baseline_hits


def test_recommendations_are_valid_for_edge_case_customers(
    spark, odd, plans_for_large_data
):
    get_validated_recommendations(spark, odd)


def test_forecasts_outperform_daily_mean_baseline(spark, given_large):
    daily_sales = {
        (category, day): count
        for category, day, count in fetch_sql_rows(given_large, DAILY_SALES_SQL)
    }
    cutoff = max(day for _, day in daily_sales) - timedelta(days=28)
    days = [
        day
        for (day,) in fetch_sql_rows(
            given_large, "SELECT DISTINCT full_date FROM wh_date"
        )
    ]
    daily_means = Counter()
    for (category, day), count in daily_sales.items():
        daily_means[category] += (
            count / (days.index(cutoff) + 1) if day <= cutoff else 0
        )

    rows = collect_sorted_rows(forecast_category_sales(spark, given_large))
    horizon = [day for day in days if cutoff < day <= cutoff + timedelta(days=28)]
    expected = [
        (category, day, daily_sales.get((category, day), 0))
        for category in sorted(daily_means)
        for day in horizon
    ]
    assert [row[:3] for row in rows] == expected
    total_abs_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert total_abs_error <= 0.75 * sum(
        abs(daily_means[category] - actual) for category, _, actual, _ in rows
    )


def test_holdout_sales_do_not_leak_into_forecasts(spark, odd, extract):
    tables = make_edge_case_tables(seed=7)
    latest_facts = [fact for fact in tables["wh_fact"] if fact["date_id"] == 0]
    tables["wh_fact"] += [
        fact | {"sale_id": -1 - fact["sale_id"]} for fact in latest_facts
    ]
    before, after = (
        collect_sorted_rows(forecast_category_sales(spark, path))
        for path in (odd, extract(**tables))
    )
    assert [row[2] for row in after] != [row[2] for row in before]
    assert [row[3] for row in after] == pytest.approx([row[3] for row in before])
    assert all(0 <= row[3] < math.inf for row in before)
