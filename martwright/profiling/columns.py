"""Exact profiles of each staged column.

Values are pre-aggregated into counts to avoid skew: a placeholder that fills half a column
shuffles only one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, length, lit, sqrt
from pyspark.sql.types import NumericType

from martwright.functions.money import safe_divide
from martwright.functions.parsing import value_sql
from martwright.model.retail import TEXT_COLUMNS, TYPED_SOURCES
from martwright.model.spec import names
from martwright.operators.frames import cells, with_column_names
from martwright.operators.lookup import lookup
from martwright.operators.ordering import running_totals, top_per_group
from martwright.operators.sizing import materialize_for_stats
from martwright.sources.catalog import read_staging

_NUMERIC_SOURCES = [
    source for source in TYPED_SOURCES if isinstance(source.type, NumericType)
]


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's null, empty-string and distinct non-blank counts, and its max length."""
    profile = (
        _value_counts(read_staging(spark, folder))
        .groupBy("column_no")
        .agg(
            expr("sum(count) FILTER (WHERE value IS NULL)").alias("nulls"),
            expr("sum(count) FILTER (WHERE value = '')").alias("empties"),
            count_if(col("value") != "").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
        )
    )
    named_profile = with_column_names(profile, TEXT_COLUMNS, "left")
    return named_profile.fillna(0, ["nulls", "empties", "distinct_values"])


def frequent_values(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the most frequent non-blank values of each column, with their share of all rows."""
    staged_df = read_staging(spark, folder)
    non_blank_counts = _value_counts(staged_df).filter("value <> ''")
    top_values = top_per_group(
        non_blank_counts, ["column_no"], [desc("count"), "value"], count
    )
    return with_column_names(top_values, TEXT_COLUMNS).select(
        "column_name",
        "position",
        "value",
        col("count").alias("row_count"),
        safe_divide("count", staged_df.select(F.count("*")).scalar()).alias("share"),
    )


def profile_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, mean, exact median and standard deviation of each numeric column.

    Unparseable values are ignored. The median is derived from a cumulative count over the
    distinct values, so no column is ever collected into a single task.
    """
    numeric_df = read_staging(spark, folder).selectExpr(
        *(
            f"CAST({value_sql(source)} AS decimal(12,2)) AS {source.name}"
            for source in _NUMERIC_SOURCES
        )
    )
    value_counts = (
        cells(numeric_df, names(_NUMERIC_SOURCES))
        .dropna()
        .groupBy("column_no", "value")
        .count()
    )
    cumulative_counts = running_totals(
        value_counts, ["column_no", "value"], {"through": col("count")}
    )
    column_stats = cumulative_counts.groupBy("column_no").agg(
        F.sum("count").alias("value_count"),
        safe_divide(expr("sum(value * count)"), F.sum("count")).alias("mean_value"),
        expr("min(through - count)").alias("start"),
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"min(value) FILTER (WHERE through - start >= {rank})"

    middle_sum_sql = f"{value_at_rank_sql('(value_count + 1) DIV 2')} + {value_at_rank_sql('value_count DIV 2 + 1')}"
    sum_squared_deviations = expr("sum(count * pow(value - mean_value, 2))")
    profile = (
        lookup(cumulative_counts, materialize_for_stats(column_stats), "column_no")
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("mean_value").alias("mean_value"),
            safe_divide(expr(middle_sum_sql), lit(2)).alias("median_value"),
            sqrt(safe_divide(sum_squared_deviations, F.sum("count") - 1)).alias(
                "stddev_value"
            ),
        )
    )
    return with_column_names(profile, names(_NUMERIC_SOURCES), "left").fillna(
        0, ["value_count"]
    )


def _value_counts(staged_df: DataFrame) -> DataFrame:
    return cells(staged_df, TEXT_COLUMNS).groupBy("column_no", "value").count()
