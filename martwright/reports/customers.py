"""Reports on customers.

One shared account can hold a large share of all sales. To avoid skew, facts are always aggregated
to one row per customer and day or month before any join or window by customer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    count,
    lit,
    months_between,
    trunc,
)

from martwright.functions.money import coalesce_zero, safe_divide, total, sum_or_zero
from martwright.model.retail import CUSTOMER, PET, PET_BREED, PET_TYPE
from martwright.operators.lookup import lookup
from martwright.operators.ordering import rank_descending
from martwright.reports.joins import join_sales_with_dates
from martwright.sources.catalog import open_tables


def customers_with_pets(spark: SparkSession, folder: str) -> DataFrame:
    """Return every pet with its type, breed and owner's full name, sorted by owner.

    The full name is null if the first or last name is null. The pet id is a secondary sort key,
    so an owner with very many pets can be split across tasks.
    """
    tables = open_tables(spark, folder)
    full_name = concat("first_name", lit(" "), "last_name")
    dimensions = [
        tables.read(PET_TYPE, "type_id", "type_name AS pet_type"),
        tables.read(PET_BREED, "breed_id", "breed_name AS pet_breed"),
        tables.read(CUSTOMER).select("customer_id", full_name.alias("customer")),
    ]
    enriched = pets = tables.read(PET)
    for dimension in dimensions:
        enriched = lookup(
            enriched,
            dimension,
            dimension.columns[0],
            spread_by="pet_id",
            keys_like=pets,
        )
    ordered = enriched.orderBy(asc_nulls_last("customer"), "pet_id")
    return ordered.select("customer", "pet_type", "pet_breed", "pet_name")


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime metrics and revenue rank per customer, including those with no purchases."""
    tables = open_tables(spark, folder)
    purchases = (
        join_sales_with_dates(tables)
        .groupBy("customer_id", "full_date")
        .agg(
            count("*").alias("sales_count"), total("sale_total_price").alias("revenue")
        )
        .groupBy("customer_id")
        .agg(
            F.min("full_date").alias("first_purchase"),
            F.max("full_date").alias("last_purchase"),
            F.sum("sales_count").alias("sales_count"),
            count("*").alias("active_days"),
            total("revenue").alias("revenue"),
        )
    )
    customers = (
        tables.read(CUSTOMER, "customer_id", "email")
        .join(purchases, "customer_id", "left")
        .fillna(0, ["sales_count", "active_days"])
        .withColumn("revenue", coalesce_zero("revenue"))
    )
    return rank_descending(customers, "revenue", "customer_id", "revenue_rank")


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    tables = open_tables(spark, folder)
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = months_between("month_start", "cohort_month").cast("int")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        join_sales_with_dates(tables)
        .groupBy("customer_id", trunc("full_date", "month").alias("month_start"))
        .agg(total("sale_total_price").alias("revenue"))
        .join(tables.read(CUSTOMER, "customer_id"), "customer_id")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            safe_divide("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )
