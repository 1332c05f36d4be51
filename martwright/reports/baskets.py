"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, struct

from martwright.model.retail import SALES
from martwright.operators.lookup import lookup
from martwright.operators.overlap import recurring_pairs
from martwright.sources.catalog import open_tables
from martwright.sources.scratch import materialize

_BASKET_KEY = ("customer_id", "store_id", "date_id")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two baskets, regardless of basket size.

    `lift` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    sales = open_tables(spark, folder).read(SALES, *_BASKET_KEY, "product_id")
    basket_items = materialize(
        sales.dropna()
        .distinct()
        .select(struct(*_BASKET_KEY).alias("basket"), col("product_id").alias("item"))
    )
    pairs = recurring_pairs(basket_items).toDF("product_a", "product_b", "baskets")
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        join_key = f"product_{side}"
        product_keys = basket_items.select(col("item").alias(join_key))
        pairs = lookup(
            pairs,
            item_counts.toDF(join_key, f"baskets_{side}"),
            join_key,
            keys_like=product_keys,
        )

    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    lift = col("baskets") / col("baskets_a") * total_baskets / col("baskets_b")
    return pairs.withColumn("lift", lift)
