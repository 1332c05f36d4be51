"""Attribute history, which is lost in dimensions that keep only the first record per key.

Every job aggregates sales to at most one row per key and day before applying window functions.
Window partition size is therefore bounded by the number of days, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    months_between,
    row_number,
    struct,
    trunc,
    when,
)

from martwright.functions.parsing import all_values_present, values
from martwright.model.retail import PRODUCT, SOURCE_BY_NAME
from martwright.model.spec import ARRIVAL
from martwright.operators.lookup import lookup
from martwright.sources.catalog import read_staging
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse

PRICE_HISTORY = "product_price_history"
ADDRESS_HISTORY = "customer_address_history"
STOCK_SNAPSHOT = "fact_monthly_stock"


def product_price_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's price by sale date."""
    prices = _dated_prices(read_staging(spark, folder)).filter("price IS NOT NULL")
    with Warehouse(spark, out).change() as txn:
        return txn.replace(
            PRICE_HISTORY, build_scd2_versions(prices, PRODUCT.key, ["price"])
        )


def customer_address_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's address by sale date.

    Records missing a country or postal code are ignored, so they don't count as address changes.
    """
    staging_cols = (
        "customer_email",
        "sale_date",
        "customer_country",
        "customer_postal_code",
    )
    sources = [SOURCE_BY_NAME[name] for name in staging_cols]
    address_cols = ["country", "postal_code"]
    addresses = (
        read_staging(spark, folder)
        .filter(all_values_present(sources))
        .select(ARRIVAL, *values(sources))
        .toDF(ARRIVAL, "email", "full_date", *address_cols)
    )
    with Warehouse(spark, out).change() as txn:
        return txn.replace(
            ADDRESS_HISTORY, build_scd2_versions(addresses, ["email"], address_cols)
        )


def build_scd2_versions(
    sales: DataFrame, key_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 rows per key, starting a new version whenever `tracked_cols` change.

    Each day uses the values of its latest record, and late-arriving records are ordered by
    `full_date`. Reverting to earlier values also starts a new version. `valid_to` is the next
    version's start date, or null for the current version.
    """
    date_window = Window.partitionBy(*key_cols).orderBy("full_date")
    return (
        sales.groupBy(*key_cols, "full_date")
        .agg(*(max_by(name, ARRIVAL).alias(name) for name in tracked_cols))
        .withColumn("previous", lag(struct(*tracked_cols)).over(date_window))
        .filter(~struct(*tracked_cols).eqNullSafe(col("previous")))
        .select(
            *key_cols,
            row_number().over(date_window).alias("version"),
            *tracked_cols,
            col("full_date").alias("valid_from"),
            lead("full_date").over(date_window).alias("valid_to"),
        )
    )


def monthly_stock_snapshot(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each product's closing stock for every month from its first reading to its last.

    A reading is a staged record with a product, sale date and stock level, even if its sale is not
    loaded. Closing stock is the month's latest reading; months without one are forward-filled.
    """
    sources = [SOURCE_BY_NAME["sale_date"], SOURCE_BY_NAME["product_quantity"]]
    month_window = Window.partitionBy(*PRODUCT.key).orderBy("month")
    stock = col("last.stock").cast("bigint")
    months_covered = months_between(lead("month").over(month_window), "month").cast(
        "int"
    )
    snapshot = (
        read_staging(spark, folder)
        .filter(all_values_present([*PRODUCT.naming_sources, *sources]))
        .select(ARRIVAL, *values([*PRODUCT.key_sources, *sources]))
        .toDF(ARRIVAL, *PRODUCT.key, "day", "stock")
        .groupBy(*PRODUCT.key, trunc("day", "month").alias("month"))
        .agg(
            F.max(struct("day", ARRIVAL, "stock")).alias("last"),
            count("*").alias("readings"),
        )
        .withColumn("change", stock - lag(stock).over(month_window))
        .withColumn("covered", coalesce(months_covered, lit(1)))
        .withColumn("later", expr("explode(sequence(0, covered - 1))"))
        .selectExpr(
            *PRODUCT.key,
            "add_months(month, later) AS month",
            "last.stock AS closing_stock",
            "last.day AS counted_on",
            "if(later = 0, readings, 0) AS readings",
            "if(later = 0, change, 0) AS stock_change",
        )
    )
    with Warehouse(spark, out).change() as txn:
        return txn.replace(STOCK_SNAPSHOT, snapshot)


def fill_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing or invalid staged prices with the product's price as of the sale date.

    Uses the latest priced record of the most recent day with a price, on or before the sale date,
    even if that record arrived after the sale. Sales with no such record get nulls.
    """
    sales = materialize(_dated_prices(read_staging(spark, folder)))
    daily_key = [*PRODUCT.key, "full_date"]
    priced_arrival = when(col("price").isNotNull(), col(ARRIVAL))
    daily_prices = sales.groupBy(*daily_key).agg(
        max_by("price", priced_arrival).alias("price"),
        F.max(priced_arrival).alias("source_arrival_no"),
        bool_or(col("price").isNull()).alias("has_gap"),
    )
    price_struct = when(
        col("price").isNotNull(),
        struct("price", col("full_date").alias("price_date"), "source_arrival_no"),
    )
    date_window = Window.partitionBy(*PRODUCT.key).orderBy("full_date")
    filled = daily_prices.withColumn(
        "source", last(price_struct, ignorenulls=True).over(date_window)
    )

    unpriced = sales.filter("price IS NULL").select(ARRIVAL, *daily_key)
    as_of_prices = filled.filter("has_gap").select(*daily_key, "source")
    return lookup(unpriced, as_of_prices, daily_key, null_safe=True).select(
        ARRIVAL, "full_date", "source.*"
    )


def _dated_prices(staged: DataFrame) -> DataFrame:
    """Return sales that have a product and a date; `price` is null if blank or unparseable."""
    sale_date = SOURCE_BY_NAME["sale_date"]
    price = SOURCE_BY_NAME["product_price"]
    return (
        staged.filter(all_values_present([*PRODUCT.naming_sources, sale_date]))
        .select(ARRIVAL, *values([*PRODUCT.key_sources, sale_date, price]))
        .toDF(ARRIVAL, *PRODUCT.key, "full_date", "price")
    )
