"""Reports by product category. Each sale is attributed to its product's stored category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc_nulls_first,
    expr,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from martwright.functions.money import safe_divide, total, sum_or_zero
from martwright.functions.parsing import all_values_present, value, values
from martwright.model.retail import (
    CATEGORY,
    CUSTOMER,
    PET,
    PET_TYPE,
    PRODUCT,
    SALES,
    SOURCE_BY_NAME,
)
from martwright.model.spec import ARRIVAL, names
from martwright.operators.lookup import lookup
from martwright.operators.ordering import number_rows
from martwright.reports.joins import join_products_with_categories
from martwright.reports.products import product_sales
from martwright.sources.catalog import open_tables, read_staging


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by product category and pet category, in descending order with nulls first."""
    tables = open_tables(spark, folder)
    revenues = (
        product_sales(tables)
        .join(join_products_with_categories(tables, *CATEGORY.key), "product_id")
        .groupBy(*CATEGORY.key)
        .agg(total("revenue").alias("revenue"))
    )
    order = [desc_nulls_first("revenue"), *map(asc_nulls_last, CATEGORY.key)]
    categories = tables.read(CATEGORY, *CATEGORY.column_names)
    ranked = number_rows(revenues, order, "position", bounded_by=categories)
    return ranked.select(col("position").cast("int"), *revenues.columns).orderBy(
        "position"
    )


def category_revenue_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue by category that loading the staged sales would produce.

    No tables are written. The model's rules determine which sales load and which record sets a
    product's category. A single scan aggregates sales by product and staged category, then each
    product's totals are attributed to the category of its first valid record.
    """
    product_key = names(PRODUCT.key_sources)
    category_key = names(CATEGORY.key_sources)
    return (
        read_staging(spark, folder)
        .select(
            *values([*PRODUCT.key_sources, *CATEGORY.key_sources]),
            when(all_values_present(PRODUCT.needed_sources), col(ARRIVAL)).alias(
                "filed_at"
            ),
            all_values_present(SALES.needed_sources).alias("is_complete"),
            value(SOURCE_BY_NAME["sale_total_price"]),
        )
        .groupBy(*product_key, *category_key)
        .agg(
            F.min("filed_at").alias("filed_at"),
            count_if("is_complete").alias("sales_count"),
            total(when(col("is_complete"), col("sale_total_price"))).alias("revenue"),
        )
        .groupBy(*product_key)
        .agg(
            min_by(struct(*category_key), "filed_at").alias("category"),
            F.sum("sales_count").alias("sales_count"),
            total("revenue").alias("revenue"),
        )
        .filter("category IS NOT NULL AND sales_count > 0")
        .groupBy(*(f"category.{name}" for name in category_key))
        .agg(F.sum("sales_count"), total("revenue"))
        .toDF(*CATEGORY.key, "sales_count", "revenue")
    )


def revenue_by_pet_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and revenue by the customer's pet type and the product category.

    The pet type is null for customers without one. A sale counts once for each distinct pet type
    its customer owns. `allocated_revenue` instead splits it evenly across those types, so that
    column sums to total revenue.
    """
    tables = open_tables(spark, folder)
    pets = tables.read(PET, "pet_id", "customer_id", "type_id")
    customer_pet_types = (
        lookup(pets, tables.read(PET_TYPE, "type_id", "type_name"), "type_id")
        .select("customer_id", col("type_name").alias("pet_type"))
        .distinct()
        .withColumn("types", count("*").over(Window.partitionBy("customer_id")))
    )
    sales = tables.read(
        SALES, "sale_id", "customer_id", "product_id", "sale_total_price"
    )
    return (
        lookup(
            sales, join_products_with_categories(tables, "category_name"), "product_id"
        )
        .groupBy("customer_id", "category_name")
        .agg(
            count("*").alias("sales_count"),
            sum_or_zero("sale_total_price").alias("revenue"),
        )
        .join(tables.read(CUSTOMER, "customer_id"), "customer_id")
        .join(customer_pet_types, "customer_id", "left")
        .groupBy("pet_type", "category_name")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            total("revenue").alias("revenue"),
            F.sum(safe_divide("revenue", coalesce("types", lit(1)))).alias(
                "allocated_revenue"
            ),
        )
    )


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between product rating and units sold for each category.

    Unsold products count as 0 units. The correlation is null if either variable is constant.
    """
    tables = open_tables(spark, folder)
    both_vary = expr("min(rating) < max(rating) AND min(sold) < max(sold)")
    denominator = stddev_pop("rating") * stddev_pop("sold")
    return (
        join_products_with_categories(tables, "category_name", "rating")
        .filter("rating IS NOT NULL")
        .join(product_sales(tables), "product_id", "left")
        .withColumn("sold", coalesce("units", lit(0)))
        .groupBy("category_name")
        .agg(
            count("*").alias("products"),
            safe_divide(F.sum("rating"), count("*")).alias("mean_rating"),
            F.sum("sold").alias("units"),
            when(
                both_vary, safe_divide(covar_pop("rating", "sold"), denominator)
            ).alias("correlation"),
        )
    )
