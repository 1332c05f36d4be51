"""Reports on products and their suppliers.

Reports that aggregate facts do so per product before joining the product dimension. This avoids
skew from best-selling products, and only narrow aggregated rows are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    desc,
    desc_nulls_first,
    lit,
    row_number,
    when,
)

from martwright.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from martwright.model.retail import PRODUCT, SALES, SUPPLIER
from martwright.operators.lookup import lookup
from martwright.operators.ordering import running_totals, top_per_group
from martwright.reports.joins import (
    join_products_with_categories,
    join_sales_with_dates,
)
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.scratch import materialize


def top_products_by_revenue(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top `count` products by revenue, grouped by name and brand.

    Products whose sale totals are all null sort first so they are not overlooked.
    """
    tables = open_tables(spark, folder)
    order = [desc_nulls_first("total_revenue"), *map(asc_nulls_last, PRODUCT.key)]
    return (
        product_sales(tables)
        .join(tables.read(PRODUCT, "product_id", *PRODUCT.key), "product_id")
        .groupBy(*PRODUCT.key)
        .agg(total("revenue").alias("total_revenue"))
        .orderBy(*order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def top_products_per_category(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top `count` products by revenue for each year and category."""
    tables = open_tables(spark, folder)
    group_columns = ["year", "category_name"]
    revenues = (
        join_sales_with_dates(tables)
        .groupBy("year", "product_id")
        .agg(total("sale_total_price").alias("revenue"))
        .join(
            join_products_with_categories(tables, "category_name", *PRODUCT.key),
            "product_id",
        )
        .groupBy(*group_columns, *PRODUCT.key)
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    order = [desc("revenue"), *map(asc_nulls_last, PRODUCT.key)]
    top_products = top_per_group(revenues, group_columns, order, count)
    return top_products.select(*group_columns, "position", *PRODUCT.key, "revenue")


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    The class depends on the cumulative revenue share of the higher-ranked products: A below 80%,
    B below 95%, otherwise C.
    """
    tables = open_tables(spark, folder)
    positive_revenues = (
        product_sales(tables)
        .filter("revenue > 0")
        .join(tables.read(PRODUCT, "product_id"), "product_id")
        .select("product_id", "revenue")
    )
    ranked = running_totals(
        positive_revenues,
        [desc("revenue"), "product_id"],
        {"position": lit(1), "cumulative_revenue": col("revenue")},
    )
    scaled_preceding_revenue = (col("cumulative_revenue") - col("revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < col("overall") * 80, "A")
        .when(scaled_preceding_revenue < col("overall") * 95, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "overall", ranked.select(total("revenue")).scalar()
    ).select(
        "product_id",
        "position",
        "revenue",
        col("cumulative_revenue").cast(TOTAL_TYPE),
        abc_class.alias("abc_class"),
    )


def unsold_products(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Return products not sold in the `days` up to the latest sale date, with their stock value."""
    tables = open_tables(spark, folder)
    sales = join_sales_with_dates(tables)
    last_sales = sales.groupBy("product_id").agg(F.max("full_date").alias("last_sold"))
    latest_sale_date = sales.select(F.max("full_date")).scalar()
    stock_value = (col("price") * col("quantity")).cast(TOTAL_TYPE)
    return (
        tables.read(PRODUCT)
        .join(last_sales, "product_id", "left")
        .filter(
            col("last_sold").isNull()
            | (datediff(latest_sale_date, "last_sold") >= days)
        )
        .select(
            "product_id", *PRODUCT.key, "last_sold", stock_value.alias("stock_value")
        )
    )


def sales_outside_shelf_life(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales dated before the product's release or after its expiry, with the gap in days."""
    tables = open_tables(spark, folder)
    product_dates = tables.read(PRODUCT, "product_id", "release_date", "expiry_date")
    sales = lookup(
        join_sales_with_dates(tables),
        product_dates,
        "product_id",
        spread_by="sale_id",
        keys_like=tables.read(SALES),
    )
    days_early = datediff("release_date", "full_date")
    days_late = datediff("full_date", "expiry_date")
    return sales.filter((days_early > 0) | (days_late > 0)).select(
        "sale_id",
        "product_id",
        "store_id",
        "full_date",
        when(days_early > 0, "before_release")
        .otherwise("after_expiry")
        .alias("problem"),
        when(days_early > 0, days_early).otherwise(days_late).alias("days_outside"),
        "sale_total_price",
    )


def supplier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each supplier's product count, sales, revenue and share of total supplier revenue."""
    tables = open_tables(spark, folder)
    supplier_metrics = (
        tables.read(PRODUCT, "product_id", "supplier_id")
        .join(product_sales(tables), "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("sales_count").alias("sales_count"),
            total("revenue").alias("revenue"),
        )
    )
    suppliers = materialize(
        tables.read(SUPPLIER, "supplier_id", "supplier_name", "city")
        .join(supplier_metrics, "supplier_id", "left")
        .fillna(0, ["products", "sales_count"])
        .withColumn("revenue", coalesce_zero("revenue"))
    )
    total_revenue = suppliers.select(F.sum("revenue")).scalar()
    return suppliers.withColumn("share", safe_divide("revenue", total_revenue))


def product_sales(tables: Tables) -> DataFrame:
    """Return the sales count, units and revenue for each product id in the fact table."""
    return (
        tables.read(SALES)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales_count"),
            F.sum("sale_quantity").alias("units"),
            total("sale_total_price").alias("revenue"),
        )
    )
