"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from martwright.functions.money import sum_or_zero
from martwright.model.retail import CUSTOMER
from martwright.reports.joins import join_sales_with_dates
from martwright.sources.catalog import open_tables
from martwright.sources.scratch import materialize

_RFM_FEATURES = ("recency_days", "sales_count", "revenue")


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Cluster customers with purchases using k-means, assigning each a zero-based `segment`.

    The RFM features are log-transformed and standardised so that neither their scales nor a few
    very large accounts dominate the clustering.
    """
    tables = open_tables(spark, folder)
    rfm_df = materialize(
        join_sales_with_dates(tables)
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_purchase"),
            count("*").alias("sales_count"),
            sum_or_zero("sale_total_price").alias("revenue"),
        )
        .join(tables.read(CUSTOMER, "customer_id"), "customer_id")
    )
    (last_day,) = rfm_df.select(F.max("last_purchase")).first()
    recency = datediff(lit(last_day), "last_purchase")
    rfm_df = rfm_df.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_FEATURES
    )
    if last_day is None:
        return rfm_df.withColumn("segment", lit(0))

    log_features = [log1p(greatest(name, lit(0))) for name in _RFM_FEATURES]
    features_df = rfm_df.withColumn(
        "features", _standardise_features(rfm_df, log_features)
    )
    # The default solver processes rows in blocks and fails on a block of only one or two rows.
    estimator = KMeans(
        k=segments, predictionCol="segment", maxIter=100, tol=0.01, seed=0, solver="row"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of features scaled to mean 0 and variance 1. Constant features become 0."""
    stats = df.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array_to_vector(array(*scaled))
