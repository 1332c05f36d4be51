"""Supplier matching: find duplicate suppliers and groups of related suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from martwright.functions.parsing import all_values_present, values
from martwright.functions.text import normalize_text
from martwright.model.retail import PRODUCT, SUPPLIER
from martwright.model.spec import ARRIVAL
from martwright.operators.components import connected_groups
from martwright.operators.edit_distance import find_pairs_within_two_edits
from martwright.operators.lookup import lookup
from martwright.sources.catalog import open_tables, read_staging


def similar_supplier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of staged supplier names in the same city with edit distance at most 2.

    Case and surrounding spaces are ignored. Suppliers with an unknown city form their own group.
    """
    suppliers_df = (
        read_staging(spark, folder)
        .filter(all_values_present(SUPPLIER.naming_sources))
        .groupBy(*values(SUPPLIER.key_sources))
        .agg(F.min(ARRIVAL))
        .toDF("name", "group", "item")
        .withColumn("text", normalize_text("name"))
    )
    return find_pairs_within_two_edits(suppliers_df).selectExpr(
        "a.group AS city",
        "least(a.name, b.name) AS name_a",
        "greatest(a.name, b.name) AS name_b",
        "distance",
    )


def supplier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored suppliers that share an email or phone number, directly or transitively.

    Each supplier is returned with its group's minimum id, size and total product count.
    """
    tables = open_tables(spark, folder)
    contact_keys = [
        when(col(column) != "", array(lit(column), column))
        for column in ("email", "phone")
    ]
    match_keys_df = tables.read(SUPPLIER).select(
        "supplier_id", explode(array(*contact_keys))
    )
    members_df = connected_groups(match_keys_df.toDF("node", "key"))
    members_df = members_df.toDF("supplier_id", "group_id", "group_size")
    product_counts_df = (
        members_df.join(
            tables.read(PRODUCT).groupBy("supplier_id").count(), "supplier_id", "left"
        )
        .groupBy("group_id")
        .agg(coalesce(F.sum("count"), lit(0)).alias("group_products"))
    )
    return lookup(members_df, product_counts_df, "group_id")
