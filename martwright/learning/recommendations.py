"""Cluster-based product recommendations.

Customers are grouped into a few clusters (the `taste` column) by the categories they buy from, and
products are ranked once per cluster. Each customer gets their cluster's top products, excluding
those already purchased. Nothing is scored per customer-product or product-product pair, so the
cost scales only with the number of purchases.

Purchases, cluster assignments, rankings and candidate ranks are never broadcast. They have only a
few numeric columns, and some are exploded, so they take many times their estimated size in memory.
"""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from martwright.model.retail import CUSTOMER, PRODUCT, SALES
from martwright.operators.lookup import lookup
from martwright.operators.ordering import number_rows, top_per_group
from martwright.reports.joins import join_sales_with_dates
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.scratch import materialize

_NUM_CLUSTERS = 12
# Hash categories to bound the size of a customer's profile regardless of category cardinality.
_CATEGORY_BUCKETS = 4096
# Weight of global popularity relative to popularity within the cluster.
_GLOBAL_POPULARITY_WEIGHT = 0.5
_RANKS_PER_BLOCK = 10_000

_shuffled_lookup = partial(lookup, broadcast=False)


def recommend_products(
    spark: SparkSession, folder: str, count: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Recommend the top `count` products that each customer has not yet purchased.

    The last `held_out_days` are excluded from training so they can be used for evaluation.
    Pass 0 to train on all data.
    """
    purchases = _training_purchases(open_tables(spark, folder), held_out_days)
    if purchases.isEmpty():
        return purchases.selectExpr(
            "customer_id", "1 AS position", "product_id", "0D AS score"
        )

    customers = _cluster_customers(purchases)
    candidate_ranks = _candidate_ranks(customers, count)
    candidates = _shuffled_lookup(
        candidate_ranks,
        _rank_products_by_cluster(purchases, customers),
        ["taste", "rank"],
    )
    unpurchased_df = candidates.join(
        purchases.hint("merge"), ["customer_id", "product_id"], "anti"
    )
    recommendations = top_per_group(unpurchased_df, ["customer_id"], ["rank"], count)
    return recommendations.select("customer_id", "position", "product_id", "score")


def _training_purchases(tables: Tables, held_out_days: int) -> DataFrame:
    """Return distinct (customer_id, product_id, category_id) first purchased before the holdout."""
    purchases = (
        join_sales_with_dates(tables)
        .groupBy("customer_id", "product_id")
        .agg(
            F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day")
        )
    )
    sales = tables.read(SALES)
    products = tables.read(PRODUCT, "product_id", "category_id")
    purchases = lookup(
        purchases, tables.read(CUSTOMER, "customer_id"), "customer_id", keys_like=sales
    )
    purchases = materialize(lookup(purchases, products, "product_id", keys_like=sales))
    (last_day,) = purchases.select(F.max("last_day")).first()
    train_df = purchases.filter(datediff(lit(last_day), "first_day") >= held_out_days)
    return train_df.drop("first_day", "last_day")


def _cluster_customers(purchases: DataFrame) -> DataFrame:
    """Return each customer's cluster (`taste`) and number of products purchased (`owned`)."""
    bucket = pmod(xxhash64("category_id"), lit(_CATEGORY_BUCKETS)).cast("string")
    profiles = materialize(
        purchases.groupBy("customer_id").agg(
            collect_set(bucket).alias("categories"), F.count("*").alias("owned")
        )
    )
    stages = [
        CountVectorizer(inputCol="categories", outputCol="profile"),
        Normalizer(inputCol="profile", outputCol="features"),
        KMeans(
            k=_NUM_CLUSTERS, predictionCol="taste", maxIter=10, seed=0, solver="row"
        ),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    return materialize(
        model.transform(profiles).select("customer_id", "taste", "owned")
    )


def _rank_products_by_cluster(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return (taste, rank, product_id, score) for every cluster and every purchased product."""
    purchases_per_cluster = dict(customers.groupBy("taste").sum("owned").collect())
    global_score = (
        F.count("*") / sum(purchases_per_cluster.values()) * _GLOBAL_POPULARITY_WEIGHT
    )
    scores = [
        count_if(col("taste") == cluster_id) / purchases_per_cluster.get(cluster_id, 1)
        + global_score
        for cluster_id in range(_NUM_CLUSTERS)
    ]
    scored_df = (
        _shuffled_lookup(purchases, customers, "customer_id")
        .groupBy("product_id")
        .agg(array(*scores).alias("scores"))
        .select("product_id", posexplode("scores").alias("taste", "score"))
    )
    ranked_df = number_rows(scored_df, ["taste", desc("score"), "product_id"], "rank")
    num_products = lit(ranked_df.count() // _NUM_CLUSTERS).cast("bigint")
    return ranked_df.withColumn("rank", col("rank") - col("taste") * num_products)


def _candidate_ranks(customers: DataFrame, count: int) -> DataFrame:
    """Generate ranks 1 to `owned + count` per customer, enough for `count` unpurchased products.

    A shared account may have purchased most of the catalogue, so long rank ranges are split into
    blocks and repartitioned to avoid skew.
    """
    return (
        customers.selectExpr("customer_id", "taste", f"owned + {count} AS depth")
        .selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_BLOCK})) AS start")
        .repartition("customer_id", "start")
        .selectExpr(
            "customer_id",
            "taste",
            f"explode(sequence(start, least(start + {_RANKS_PER_BLOCK - 1}, depth))) AS rank",
        )
    )
