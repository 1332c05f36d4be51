"""Data quality checks on staged values. Each scans its columns once without shuffling records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from martwright.functions.faults import validation_errors, has_validation_error
from martwright.functions.money import TOTAL_TYPE
from martwright.functions.parsing import stored_length_sql, unreadable_sql, values
from martwright.model.retail import LIMITED_SOURCES, SOURCE_BY_NAME, TYPED_SOURCES
from martwright.model.spec import ARRIVAL, SourceColumn, names
from martwright.operators.frames import chunk_columns, summarize_each, union_all
from martwright.sources.catalog import read_staging


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """For each column with a length limit, return the violation count and the maximum length."""
    lengths = read_staging(spark, folder).selectExpr(
        *(f"{stored_length_sql(source)} AS {source.name}" for source in LIMITED_SOURCES)
    )
    summaries = [
        {
            "column_name": f"'{source.name}'",
            "max_allowed": str(source.limit),
            "violations": f"count_if({source.name} > {source.limit})",
            "longest": f"max({source.name})",
        }
        for source in LIMITED_SOURCES
    ]
    return union_all(
        summarize_each(lengths, chunk) for chunk in chunk_columns(summaries)
    )


def check_castable(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, valid and unparseable values per typed column, and report the first failure."""
    flagged = read_staging(spark, folder).selectExpr(
        *names(TYPED_SOURCES),
        *(
            f"if({unreadable_sql(source)}, {ARRIVAL}, NULL) AS bad_{source.name}"
            for source in TYPED_SOURCES
        ),
    )
    summaries = [
        {
            "column_name": f"'{name}'",
            "blanks": f"count(*) - count_if({name} <> '')",
            "readable": f"count_if({name} <> '') - count(bad_{name})",
            "violations": f"count(bad_{name})",
            "first_bad_arrival_no": f"min(bad_{name})",
            "first_bad_value": f"min_by({name}, bad_{name})",
        }
        for name in names(TYPED_SOURCES)
    ]
    return union_all(
        summarize_each(flagged, chunk) for chunk in chunk_columns(summaries)
    )


def audit_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales whose stated total differs from price times quantity.

    Loads copy the stated total without checking it.
    """
    numeric_sources = [
        SOURCE_BY_NAME["product_price"],
        SOURCE_BY_NAME["sale_quantity"],
        SOURCE_BY_NAME["sale_total_price"],
    ]
    return (
        read_staging(spark, folder)
        .select(ARRIVAL, *values(numeric_sources))
        .select(
            ARRIVAL,
            expr("product_price * sale_quantity")
            .cast(TOTAL_TYPE)
            .alias("expected_total"),
            col("sale_total_price").alias("stated_total"),
        )
        .withColumn(
            "difference", expr("stated_total - expected_total").cast(TOTAL_TYPE)
        )
        .filter("difference <> 0")
    )


def find_invalid_values(
    staged: DataFrame, sources: Iterable[SourceColumn], *passthrough_columns: str
) -> DataFrame:
    """Return one row per value that is unparseable or exceeds its length limit.

    The output has the `passthrough_columns`, followed by `column_name`, `fault` and `value`.
    """
    checked_sources = [source for source in sources if source.is_checked]
    return union_all(
        staged.filter(has_validation_error(chunk)).select(
            *passthrough_columns, inline(validation_errors(chunk))
        )
        for chunk in chunk_columns(checked_sources)
    )
