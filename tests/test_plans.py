"""Tests that query plans scale: column pruning, no cross joins and no single-partition stages."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from martwright.jobs import discover_jobs
from martwright.model.retail import SALES
from martwright.plans import loader
from martwright.plans.loads import load_with_ancestors
from martwright.sources.catalog import read_staging
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse
from tests.support.extracts import make_sale, make_staged_rows
from tests.support.plans import assert_plan_is_scalable, explain_plan
from tests.support.settings import session_settings


@pytest.fixture
def written_plans(monkeypatch):
    """Capture each Parquet write's query plan and return a function to look up plans by table."""
    plans_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans_by_path[f"{path}/"] = explain_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda table: "".join(
        plan for path, plan in plans_by_path.items() if f"/{table}/" in path
    )


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_report_prunes_unused_columns(spark, given):
    plan = explain_plan(discover_jobs()["top_products_by_revenue"](spark, given))
    assert get_scanned_columns(plan) == [
        {"product_id", "sale_total_price"},
        {"product_id", "product_name", "brand"},
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark, given):
    plan = explain_plan(discover_jobs()["frequent_values"](spark, given), "simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_numbering_small_category_table_skips_materialization(
    spark, given, written_plans
):
    discover_jobs()["revenue_by_category"](spark, given)
    assert not written_plans("rows")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_plan_is_scalable(discover_jobs()["revenue_by_category"](spark, given))
    assert "rangepartitioning" in written_plans("rows")


def test_dimension_load_pushes_down_filters_and_shuffles_once(
    spark, given, written_plans
):
    discover_jobs()["load_dim_seller"](spark, given)
    plan = written_plans("dim_seller")
    assert [len(columns) for columns in get_scanned_columns(plan)] == [6]
    assert (
        "PushedFilters: [IsNotNull(seller_email), Not(EqualTo(seller_email,))]" in plan
    )
    assert "partial_min_by" in plan
    assert plan.count("hashpartitioning") == 1


def test_fact_load_broadcasts_small_dimensions_without_shuffle(
    spark, given, written_plans
):
    load_with_ancestors(Warehouse(spark), read_staging(spark, given), SALES)
    assert "BroadcastHashJoin" in written_plans("fact_sales")
    assert "partitioning" not in written_plans("fact_sales")


def test_fact_load_detects_hot_keys_and_resolves_foreign_keys_once(
    spark, odd, plans_for_large_data, written_plans, monkeypatch
):
    calls = []
    original_hot_keys = loader.hot_keys_of_each
    monkeypatch.setattr(
        loader,
        "hot_keys_of_each",
        lambda *args: calls.append(args) or original_hot_keys(*args),
    )
    assert "Join" not in explain_plan(discover_jobs()["load_fact_sales"](spark, odd))
    assert [len(keys) for _, keys in calls if ["seller_email"] in keys] == [5]
    join_keys = re.findall(
        r"Left keys.*", written_plans("rows") + written_plans("fact_sales")
    )
    assert len(join_keys) == 5


def test_round_trip_joins_facts_to_staging_once(
    spark, odd, plans_for_large_data, written_plans
):
    plans = explain_plan(
        discover_jobs()["round_trip_differences"](spark, odd)
    ) + written_plans("rows")
    assert len(re.findall(r"Left keys.*arrival_no", plans)) == 1


def test_small_batch_does_not_shuffle_large_dimension(
    spark, extract, out, written_plans
):
    customers = [
        {"customer_id": n, "email": f"{n}@example.com"} for n in range(200_000)
    ]
    pets = [{"pet_id": n, "customer_id": n, "pet_name": "Tom"} for n in range(200_000)]
    sales = make_staged_rows(make_sale(customer_email="7@example.com"), make_sale())
    input_dir = extract(staged_sales=sales, wh_customer=customers, wh_pet=pets)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        rows_added = dict(
            discover_jobs()["append_batch"](spark, input_dir, out)[
                "tbl", "rows_added"
            ].collect()
        )
    assert (
        rows_added["dim_customer"],
        rows_added["dim_pet"],
        rows_added["fact_sales"],
    ) == (1, 1, 2)
    assert "SortMergeJoin" not in written_plans("dim_customer") + written_plans(
        "fact_sales"
    )


@pytest.mark.parametrize(
    "unfit",
    [
        "SELECT row_number() OVER (ORDER BY id) FROM range(0, 9, 1, 3)",
        "SELECT * FROM range(9) AS a CROSS JOIN range(9) AS b(other)",
        "SELECT /*+ BROADCAST(b) */ * FROM range(9) AS a JOIN range(9) AS b USING (id)",
    ],
)
def test_plan_check_rejects_unscalable_plans(spark, plans_for_large_data, unfit):
    with pytest.raises(AssertionError):
        assert_plan_is_scalable(spark.sql(unfit))
    with pytest.raises(AssertionError):
        materialize(spark.sql(unfit))
