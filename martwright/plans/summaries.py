"""Pre-aggregated summary tables that serve queries without rescanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    quarter,
    trunc,
    when,
    year,
)

from martwright.functions.money import total
from martwright.functions.parsing import all_values_present, values
from martwright.model.retail import DATE, PRODUCT, SALES, SOURCE_BY_NAME, STAGING
from martwright.model.spec import names
from martwright.operators.lookup import lookup
from martwright.plans.loader import claim_new_files, natural_keys
from martwright.reports.calendar import quarterly_sales
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.warehouse import Warehouse

QUARTERLY_SUMMARY = "quarterly_summary"
MONTHLY_CUSTOMERS = "monthly_customer_sketches"

_SUMMARISED_FILES = "quarterly_summary_files"
# 2^14 registers: at most 16 KB per month, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def refresh_quarterly_summary(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Incrementally merge loadable staged sales into the quarterly summary table.

    The fact table is read only to initialize the summary. A late-arriving sale restates the
    quarter of its sale date. `added_sales` and `action` record how the latest merge affected each
    quarter. Previously merged files are skipped.
    """
    source = open_tables(spark, folder)
    warehouse = Warehouse(spark, out)
    with warehouse.change() as txn:
        if QUARTERLY_SUMMARY not in txn:
            txn.append(QUARTERLY_SUMMARY, quarterly_sales(source))

    with warehouse.change() as txn:
        new_records = claim_new_files(txn, source.read(STAGING), _SUMMARISED_FILES)
        new_totals = _aggregate_loadable_sales(source, new_records)
        merged = (
            txn.read(QUARTERLY_SUMMARY, *new_totals.columns)
            .withColumn("added_sales", lit(0))
            .unionByName(new_totals.withColumn("added_sales", col("sales_count")))
            .groupBy("year", "quarter")
            .agg(
                F.sum("sales_count").alias("sales_count"),
                total("revenue").alias("revenue"),
                F.sum("added_sales").alias("added_sales"),
            )
        )
        action = (
            when(col("added_sales") == col("sales_count"), "inserted")
            .when(col("added_sales") == 0, "unchanged")
            .otherwise("updated")
        )
        return txn.replace(QUARTERLY_SUMMARY, merged.withColumn("action", action))


def approx_customers_by_period(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store monthly HLL sketches and estimate distinct customers per month, quarter and year.

    Distinct counts are not additive across months, but sketches can be merged.
    """
    source = open_tables(spark, folder)
    sales = source.read(SALES, "sale_id", "date_id", "customer_id").dropna()
    months = source.read(DATE).select(
        "date_id", trunc("full_date", "month").alias("month")
    )
    sketches = (
        lookup(sales, months, "date_id")
        .groupBy("month")
        .agg(
            count("*").alias("sales_count"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    with Warehouse(spark, out).change() as txn:
        return customers_by_period(txn.replace(MONTHLY_CUSTOMERS, sketches))


def customers_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Return the sales count and estimated distinct customers per month, quarter and year."""
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array('month', 'quarter', 'year')) AS level"
        )
        .groupBy("level", expr("trunc(month, level)").alias("period_start"))
        .agg(
            F.sum("sales_count").alias("sales_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def _aggregate_loadable_sales(source: Tables, staged_df: DataFrame) -> DataFrame:
    """Aggregate complete sales by quarter and product, keeping only stored or staged products."""
    key_columns = names(PRODUCT.key_sources)
    product_totals = (
        staged_df.filter(all_values_present(SALES.needed_sources))
        .select(
            *values(
                [
                    *PRODUCT.key_sources,
                    SOURCE_BY_NAME["sale_date"],
                    SOURCE_BY_NAME["sale_total_price"],
                ]
            )
        )
        .groupBy(
            *key_columns,
            year("sale_date").alias("year"),
            quarter("sale_date").alias("quarter")
        )
        .agg(
            count("*").alias("sales_count"), total("sale_total_price").alias("revenue")
        )
    )
    staged_products = source.read(STAGING).filter(
        all_values_present(PRODUCT.needed_sources)
    )
    known_products = (
        staged_products.select(*values(PRODUCT.key_sources))
        .unionByName(natural_keys(source, PRODUCT, product_totals).select(*key_columns))
        .distinct()
    )
    return lookup(
        product_totals, known_products, key_columns, "semi", null_safe=True
    ).drop(*key_columns)
