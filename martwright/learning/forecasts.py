"""Forecast the daily number of sales in each category.

Individual categories are too noisy to estimate seasonality, so the forecast is top-down. A single
Poisson regression fits weekday, month and trend effects on the daily totals, and its predictions
are allocated to categories by their share of historical sales.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
    unix_date,
)

from martwright.model.retail import DATE, SALES
from martwright.operators.lookup import lookup
from martwright.reports.joins import join_products_with_categories
from martwright.sources.catalog import open_tables
from martwright.sources.scratch import materialize

# Just enough regularisation to keep the fit well defined when a month or weekday never occurs.
_REG_PARAM = 1e-4


def forecast_category_sales(
    spark: SparkSession, folder: str, test_days: int = 28
) -> DataFrame:
    """Forecast sales for the trading days in the last `test_days`, training on all earlier days.

    Returns forecast and actual counts for each category with sales in the training period.
    """
    tables = open_tables(spark, folder)
    sales = tables.read(SALES, "sale_id", "product_id", "date_id")
    calendar = tables.read(DATE).select("date_id", unix_date("full_date").alias("day"))
    daily_sales = materialize(
        lookup(
            sales, join_products_with_categories(tables, "category_name"), "product_id"
        )
        .groupBy("category_name", "date_id")
        .count()
        .join(calendar, "date_id")
        .groupBy("category_name", "day")
        .agg(F.sum("count").alias("sales"))
    )
    first_day, last_day = (
        day or 0 for day in daily_sales.select(F.min("day"), F.max("day")).first()
    )
    last_train_day = last_day - test_days
    train_df = daily_sales.filter(col("day") <= last_train_day)

    days = calendar.select("day").filter(col("day") <= last_day).distinct()
    forecast_df = days.filter(col("day") > last_train_day).withColumn(
        "expected", lit(0.0)
    )
    if first_day <= last_train_day:
        forecast_df = _forecast_daily_totals(
            train_df, days.filter(col("day") >= first_day), last_train_day
        )
    forecast_array = forecast_df.select(
        collect_list(struct("day", "expected"))
    ).scalar()

    share = col("sales") / train_df.select(F.sum("sales")).scalar()
    return (
        train_df.groupBy("category_name")
        .agg(F.sum("sales").alias("sales"))
        .select("category_name", share.alias("share"), forecast_array.alias("outlook"))
        .select("category_name", "share", inline("outlook"))
        .join(daily_sales, ["category_name", "day"], "left")
        .selectExpr(
            "category_name",
            "date_from_unix_date(day) AS full_date",
            "coalesce(sales, 0) AS actual_sales",
            "share * expected AS forecast_sales",
        )
    )


def _forecast_daily_totals(
    train_df: DataFrame, days: DataFrame, last_train_day: int
) -> DataFrame:
    """Predict total sales as (day, expected) for the days after `last_train_day`.

    The trend is held at its last level to avoid extrapolating too far from a short history.
    """
    date_sql = "date_from_unix_date(day)"
    feature_exprs = [
        f"least(day - {last_train_day}, 0) / 365D",
        *(f"double(dayofweek({date_sql}) = {weekday})" for weekday in range(1, 8)),
        *(f"double(month({date_sql}) = {month})" for month in range(1, 13)),
    ]
    daily_totals = train_df.groupBy("day").agg(F.sum("sales").alias("label"))
    features_df = materialize(
        days.join(daily_totals, "day", "left")
        .fillna(0, ["label"])
        .withColumn(
            "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
        )
    )
    estimator = GeneralizedLinearRegression(
        family="poisson", predictionCol="expected", regParam=_REG_PARAM, tol=1e-3
    )
    model = estimator.fit(features_df.filter(col("day") <= last_train_day))
    return model.transform(features_df.filter(col("day") > last_train_day))
