"""Profiling of duplicates, late arrivals and completeness in staged records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    trunc,
    unhex,
)

from martwright.functions.money import TOTAL_TYPE, safe_divide, total
from martwright.functions.parsing import value, values
from martwright.model.retail import SOURCE_BY_NAME, TEXT_COLUMNS
from martwright.model.spec import ARRIVAL
from martwright.operators.frames import chunk_columns, union_all
from martwright.operators.lookup import lookup
from martwright.sources.catalog import read_staging
from martwright.sources.scratch import materialize


def find_duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per group of records identical in all 50 columns, with its surplus revenue.

    Loads do not deduplicate sales, so this is how much they may overstate revenue.
    """
    return (
        read_staging(spark, folder)
        .withColumn("digest", unhex(record_digest()))
        .select("digest", value(SOURCE_BY_NAME["sale_total_price"]), "file_no", ARRIVAL)
        .groupBy("digest", "sale_total_price")
        .agg(
            F.min(ARRIVAL).alias("first_arrival_no"),
            F.max(ARRIVAL).alias("last_arrival_no"),
            count("*").alias("copies"),
            count_distinct("file_no").alias("file_count"),
        )
        .filter("copies > 1")
        .withColumn(
            "surplus_amount", expr("(copies - 1) * sale_total_price").cast(TOTAL_TYPE)
        )
        .drop("digest", "sale_total_price")
    )


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged files with exactly the same records as an earlier file, in any order.

    A file's fingerprint is the sum of its record digests, which allows partial aggregation.
    `amount` is the revenue that loading the file a second time would add.
    """
    offsets = range(1, 64, 16)
    digest_chunks = [
        f"CAST(conv(substr(digest, {offset}, 16), 16, 10) AS decimal(28,0))"
        for offset in offsets
    ]
    file_stats = materialize(
        read_staging(spark, folder)
        .select(
            "file_no",
            record_digest().alias("digest"),
            value(SOURCE_BY_NAME["sale_total_price"]),
        )
        .groupBy("file_no")
        .agg(
            array(*(expr(f"sum({chunk})") for chunk in digest_chunks)).alias(
                "fingerprint"
            ),
            count("*").alias("row_count"),
            total("sale_total_price").alias("amount"),
        )
    )
    originals = file_stats.groupBy("fingerprint").agg(
        F.min("file_no").alias("original_file_no")
    )
    duplicates = lookup(file_stats, originals, "fingerprint").filter(
        "file_no > original_file_no"
    )
    return duplicates.select("file_no", "original_file_no", "row_count", "amount")


def blank_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each column's blank rate per landing month with its overall blank rate.

    A jump in `shift` shows when an upstream source started or stopped populating a field.
    """
    blank_count_exprs = [
        f"'{name}', count(*) - count_if({name} <> '')" for name in TEXT_COLUMNS
    ]
    landed_month = trunc(col("landed_at").cast("date"), "month").alias("landed_month")
    by_month = read_staging(spark, folder).groupBy(landed_month)
    monthly_counts = union_all(
        by_month.agg(
            count("*").alias("row_count"), expr(f"map({', '.join(chunk)}) AS found")
        )
        for chunk in chunk_columns(blank_count_exprs)
    )
    column_window = Window.partitionBy("column_name")
    overall_rate = safe_divide(
        F.sum("blanks").over(column_window), F.sum("row_count").over(column_window)
    )
    return (
        monthly_counts.select("*", explode("found").alias("column_name", "blanks"))
        .select("column_name", "landed_month", "row_count", "blanks")
        .withColumn("blank_share", safe_divide("blanks", "row_count"))
        .withColumn("shift", col("blank_share") - overall_rate)
    )


def profile_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by sale month and landing month.

    `share_landed` is the cumulative share of a month's sales received by each landing month,
    which shows how long that month's totals keep changing.
    """
    month_window = Window.partitionBy("sale_month")
    cumulative_sales = F.sum("sales_count").over(month_window.orderBy("landed_month"))
    return (
        read_staging(spark, folder)
        .select(
            *values([SOURCE_BY_NAME["sale_date"], SOURCE_BY_NAME["sale_total_price"]]),
            col("landed_at").cast("date").alias("landed_on"),
        )
        .groupBy(
            trunc("sale_date", "month").alias("sale_month"),
            trunc("landed_on", "month").alias("landed_month"),
        )
        .agg(
            count("sale_date").alias("sales_count"),
            F.max(datediff("landed_on", "sale_date")).alias("max_lag_days"),
            total("sale_total_price").alias("amount"),
        )
        .filter("sales_count > 0")
        .withColumn(
            "share_landed",
            safe_divide(cumulative_sales, F.sum("sales_count").over(month_window)),
        )
    )


def record_digest() -> Column:
    """Return the hex SHA-256 of a record's values, to shuffle in place of the full record.

    Values are first serialized as a JSON array to preserve field boundaries and tell null from ''.
    """
    return expr(f"sha2(to_json(array({', '.join(TEXT_COLUMNS)})), 256)")
