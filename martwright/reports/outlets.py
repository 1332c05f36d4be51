"""Reports on stores and sellers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lag,
    lit,
    trunc,
    when,
    year,
)

from martwright.functions.money import TOTAL_TYPE, safe_divide, total, sum_or_zero
from martwright.model.retail import CUSTOMER, SALES, SELLER, STORE
from martwright.operators.lookup import lookup
from martwright.operators.ordering import rank_descending
from martwright.reports.joins import join_sales_with_dates
from martwright.sources.catalog import open_tables


def store_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's monthly revenue, month-over-month growth and year-to-date revenue.

    `previous_revenue` is null if the store had no sales in the previous calendar month, and
    `growth` is null unless that month's revenue was positive.
    """
    tables = open_tables(spark, folder)
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    ytd_window = Window.partitionBy("store_id", year("month_start")).orderBy(
        "month_start"
    )
    is_consecutive = lag("month_start").over(store_window) == add_months(
        "month_start", -1
    )
    previous_revenue = col("previous_revenue")
    return (
        join_sales_with_dates(tables)
        .groupBy("store_id", trunc("full_date", "month").alias("month_start"))
        .agg(sum_or_zero("sale_total_price").alias("revenue"))
        .join(tables.read(STORE, "store_id", "store_name"), "store_id")
        .withColumn(
            "previous_revenue", when(is_consecutive, lag("revenue").over(store_window))
        )
        .select(
            "store_id",
            "month_start",
            "store_name",
            "revenue",
            "previous_revenue",
            when(
                previous_revenue > 0,
                safe_divide(col("revenue") - previous_revenue, previous_revenue),
            ).alias("growth"),
            F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
        )
    )


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers with at least one sale by revenue within their country; ties share a rank."""
    tables = open_tables(spark, folder)
    seller_metrics = (
        tables.read(SALES)
        .groupBy("seller_id")
        .agg(
            count("*").alias("sales_count"),
            count_distinct("customer_id").alias("customers"),
            sum_or_zero("sale_total_price").alias("revenue"),
            safe_divide(F.sum("sale_total_price"), count("sale_total_price")).alias(
                "average_sale"
            ),
        )
    )
    sellers = tables.read(SELLER, "seller_id", "email", "country").join(
        seller_metrics, "seller_id"
    )
    return rank_descending(
        sellers, "revenue", "seller_id", "country_rank", within=["country"]
    )


def revenue_by_country_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by customer country and store country, with subtotals and a grand total.

    `level` (`both`, `customer`, `store` or `all`) distinguishes totals from null countries.
    """
    tables = open_tables(spark, folder)
    sales = tables.read(SALES, "sale_id", "customer_id", "store_id", "sale_total_price")
    customers = tables.read(CUSTOMER, "customer_id", "country AS customer_country")
    stores = tables.read(STORE, "store_id", "country AS store_country")
    countries = ["customer_country", "store_country"]
    level = get(lit(["both", "customer", "store", "all"]), grouping_id().cast("int"))
    return (
        lookup(sales, customers, "customer_id", spread_by="sale_id")
        .groupBy("customer_country", "store_id")
        .agg(
            count("*").alias("sales_count"), total("sale_total_price").alias("revenue")
        )
        .join(stores, "store_id")
        .cube(*countries)
        .agg(
            level.alias("level"),
            F.sum("sales_count").alias("sales_count"),
            total("revenue").alias("revenue"),
        )
        .select("level", *countries, "sales_count", "revenue")
    )
