"""Sales reports by calendar period. Facts with no match in the date dimension are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping, when

from martwright.functions.money import total
from martwright.reports.joins import join_sales_with_dates
from martwright.sources.catalog import Tables, open_tables


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales count and revenue for each calendar quarter, oldest first."""
    return quarterly_sales(open_tables(spark, folder)).orderBy("year", "quarter")


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, units, revenue and exact distinct customers by month, quarter, year and overall.

    The rollup duplicates its input for each level, so the input is pre-aggregated to one row per
    customer and month.
    """
    periods = ["year", "quarter", "month"]
    level = (
        when(grouping("year") == 1, "all")
        .when(grouping("quarter") == 1, "year")
        .when(grouping("month") == 1, "quarter")
        .otherwise("month")
    )
    return (
        join_sales_with_dates(open_tables(spark, folder))
        .groupBy(*periods, "customer_id")
        .agg(
            count("*").alias("sales_count"),
            F.sum("sale_quantity").alias("units"),
            total("sale_total_price").alias("revenue"),
        )
        .rollup(*periods)
        .agg(
            level.alias("level"),
            F.sum("sales_count").alias("sales_count"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            count_distinct("customer_id").alias("customers"),
        )
        .select("level", *periods, "sales_count", "units", "revenue", "customers")
    )


def quarterly_sales(tables: Tables) -> DataFrame:
    by_quarter = join_sales_with_dates(tables).groupBy("year", "quarter")
    return by_quarter.agg(
        count("*").alias("sales_count"), total("sale_total_price").alias("revenue")
    )
