"""Find item pairs that share at least two baskets, without enumerating all pairs in huge baskets.

This is a prefix filter (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins
in data cleaning", 2006). For each item in any large basket, its largest basket is excluded.
Two items that share two baskets still co-occur in the smaller one, so no pair is missed, while the
largest basket yields no candidates and the second largest only true matches. One membership test
per candidate then restores the exact count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from martwright.operators.candidates import candidate_pairs
from martwright.operators.lookup import lookup
from martwright.sources.scratch import materialize

LARGE_BASKET = 32


def recurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Return (item_a, item_b, shared) for item pairs that co-occur in two or more baskets.

    `basket_items` holds distinct (basket, item) rows, and is scanned several times.
    """
    large_baskets = (
        basket_items.groupBy("basket").count().filter(col("count") > LARGE_BASKET)
    )
    if large_baskets.isEmpty():
        return _count_cooccurrences(basket_items).filter("shared > 1")

    large_basket_items = materialize(
        lookup(basket_items, materialize(large_baskets), "basket")
    )
    excluded = materialize(
        large_basket_items.groupBy("item").agg(
            F.max(struct("count", "basket")).alias("largest")
        )
    )
    filtered = basket_items.join(
        excluded.select("item", "largest.basket"), ["basket", "item"], "anti"
    )
    candidates = materialize(_count_cooccurrences(filtered))
    return (
        candidates.unionByName(
            _excluded_basket_cooccurrences(candidates, excluded, large_basket_items)
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared > 1")
    )


def _count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    pairs = candidate_pairs(basket_items, ["basket"])
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("shared"))


def _excluded_basket_cooccurrences(
    candidates: DataFrame, excluded: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return pairs that also share an excluded basket, which must be the smaller of their two."""
    pairs = lookup(candidates, excluded.toDF("item_a", "of_a"), "item_a")
    pairs = lookup(
        pairs, excluded.toDF("item_b", "of_b"), "item_b", keys_like=candidates
    )
    probes = pairs.selectExpr(
        "item_a",
        "item_b",
        "least(of_a, of_b).basket AS basket",
        "if(of_a < of_b, item_b, item_a) AS item",
    )
    matched = lookup(
        probes, large_basket_items.select("basket", "item"), ["basket", "item"], "semi"
    )
    return matched.selectExpr("item_a", "item_b", "1L AS shared")
