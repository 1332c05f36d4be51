"""Reconciliation reports on dropped rows, changed values and stale dimension attributes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, struct, when

from martwright.functions.money import total
from martwright.functions.parsing import all_values_present, value, value_sql, values
from martwright.model import retail
from martwright.model.retail import (
    ENTITIES,
    PRODUCT,
    SALES,
    SOURCE_BY_NAME,
    lookup_tables,
    descriptive_attributes,
)
from martwright.model.spec import ARRIVAL, Attribute, SourceColumn, Table, names
from martwright.operators.frames import (
    first_per_key,
    run_concurrently,
    summarize_each,
    union_all,
)
from martwright.operators.lookup import lookup, bloom_filter_rows
from martwright.plans.incremental import latest_values
from martwright.plans.loader import natural_keys
from martwright.plans.loads import load_with_ancestors
from martwright.sources.catalog import Tables, open_tables, read_staging
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Snapshot, Warehouse

# Rejection reason for a sale that is missing a dimension's key, in order of precedence.
_REASONS = {
    retail.DATE: "no_date",
    retail.CUSTOMER: "no_customer",
    retail.SELLER: "no_seller",
    retail.PRODUCT: "no_product",
    retail.STORE: "no_store",
}


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged row counts and amounts by outcome: `loaded` or the first rejection reason.

    Whether a product exists depends on its other rows. Rows are pre-aggregated by product and
    outcome, so the window that checks this processes only a few rows per product.
    """
    rejection_reasons = [
        when(~all_values_present(table.naming_sources), reason)
        for table, reason in _REASONS.items()
    ]
    product_key = names(PRODUCT.key_sources)
    by_product = (
        read_staging(spark, folder)
        .select(
            *values(PRODUCT.key_sources),
            coalesce(*rejection_reasons, lit("loaded")).alias("outcome"),
            all_values_present(PRODUCT.needed_sources).alias("supplies_product"),
            value(SOURCE_BY_NAME["sale_total_price"]),
        )
        .groupBy(*product_key, "outcome", "supplies_product")
        .agg(count("*").alias("row_count"), total("sale_total_price").alias("amount"))
    )
    product_exists = bool_or("supplies_product").over(Window.partitionBy(*product_key))
    is_product_missing = col("outcome").isin("no_store", "loaded") & ~product_exists
    outcome = when(is_product_missing, "no_product").otherwise(col("outcome"))
    return (
        by_product.withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(F.sum("row_count").alias("row_count"), total("amount").alias("amount"))
    )


def round_trip_differences(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the staged sales, reconstruct them from the warehouse, and count the mismatches.

    A dimension keeps only a member's first record, so later sales can be reconstructed with a
    different price, address or category. Returns one row for each attribute of the customer,
    seller, store and product. Blank and unparseable values count as null, and comparisons are
    null-safe.
    """
    staged = read_staging(spark, folder)
    loaded = load_with_ancestors(Warehouse(spark, out), staged, SALES)
    parent_tables = [link.parent for link in SALES.links]
    entities = {
        label: table for label, table in ENTITIES.items() if table in parent_tables
    }
    # Group sales with identical attributes for a member so each variant is compared only once.
    # Until then, text columns are replaced by a hash, so only numbers are shuffled for each sale.
    typed_sources = {
        entity: _get_attribute_sources(entity, is_text=False)
        for entity in entities.values()
    }
    staged_columns = [
        column
        for entity in typed_sources
        for column in (_wording(entity), *values(typed_sources[entity]))
    ]
    grouping_sets = [
        [entity.id, _text_variant_column_name(entity), *names(typed_sources[entity])]
        for entity in typed_sources
    ]
    variant_counts = materialize(
        loaded.read(SALES, ARRIVAL, *(entity.id for entity in entities.values()))
        .join(staged.select(ARRIVAL, *staged_columns), ARRIVAL)
        .groupingSets(
            grouping_sets,
            *(name for grouping_set in grouping_sets for name in grouping_set),
        )
        .agg(count("*").alias("sales"), F.min(ARRIVAL).alias(ARRIVAL))
    )
    comparisons = [
        partial(_find_attribute_mismatches, loaded, staged, variant_counts, *item)
        for item in entities.items()
    ]
    return union_all(run_concurrently(spark, comparisons))


def stale_dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dimension members whose stored value differs from the latest staged value.

    Inserts never update a stored row, so this shows which attributes need an upsert. A member
    is compared on an attribute if any of its staged records has a valid value for it.
    """
    tables = open_tables(spark, folder)

    def count_stale_members(label: str, table: Table) -> DataFrame:
        key = names(table.key_sources)
        attributes = descriptive_attributes(table)
        latest = materialize(
            latest_values(tables.read(retail.STAGING), table, attributes)
        )
        summaries = [
            {
                "entity": f"'{label}'",
                "attribute": f"'{name}'",
                "members_compared": f"count({name})",
                "members_outdated": f"count(if({name} <=> stored.{name}, NULL, {name}))",
            }
            for name in names(attributes)
        ]
        members = natural_keys(tables, table, latest).join(
            _get_stored_attributes(tables, table), table.id
        )
        return summarize_each(lookup(members, latest, key, null_safe=True), summaries)

    comparisons = [partial(count_stale_members, *item) for item in ENTITIES.items()]
    return union_all(run_concurrently(spark, comparisons))


def _get_stored_attributes(tables: Tables, entity: Table) -> DataFrame:
    """Return each member's id and a `stored` struct of its own and its lookup tables' attributes."""
    members = tables.read(entity, *entity.column_names)
    for lookup_table in lookup_tables(entity):
        members = lookup(
            members,
            tables.read(lookup_table, *lookup_table.column_names),
            lookup_table.id,
            "left",
        )
    return members.select(
        entity.id, struct(*names(descriptive_attributes(entity))).alias("stored")
    )


def _get_attribute_sources(entity: Table, is_text: bool) -> list[SourceColumn]:
    return [
        attribute.source
        for attribute in descriptive_attributes(entity)
        if attribute.source.is_text == is_text
    ]


def _text_variant_column_name(entity: Table) -> str:
    return f"{entity}_wording"


def _wording(entity: Table) -> Column:
    """Return a hash of the entity's text attributes, treating nulls as empty strings."""
    text_columns_sql = ", ".join(
        f"ifnull({name}, '')"
        for name in names(_get_attribute_sources(entity, is_text=True))
    )
    return expr(f"xxhash64({text_columns_sql}) AS {_text_variant_column_name(entity)}")


def _find_attribute_mismatches(
    loaded: Snapshot, staged: DataFrame, versions: DataFrame, label: str, entity: Table
) -> DataFrame:
    """Count the sales whose staged and stored values differ, for each attribute of the entity.

    The text values for each hash are read from one representative sale.
    """
    summaries = [
        {
            "entity": f"'{label}'",
            "attribute": f"'{attribute.source.name}'",
            "sales_compared": "coalesce(sum(sales), 0)",
            "sales_differing": f"coalesce(sum(if({_null_safe_equals_sql(attribute)}, 0, sales)), 0)",
        }
        for attribute in descriptive_attributes(entity)
    ]
    entity_variants = versions.filter(col(entity.id).isNotNull())
    hash_column = _text_variant_column_name(entity)
    member_hashes = materialize(
        entity_variants.groupBy(entity.id, hash_column).agg(
            F.min(ARRIVAL).alias(ARRIVAL)
        )
    )
    staged_text = staged.select(
        ARRIVAL, *names(_get_attribute_sources(entity, is_text=True))
    )
    candidates = bloom_filter_rows(staged_text, member_hashes, ARRIVAL).select(
        "*", _wording(entity)
    )
    text_variants = lookup(
        member_hashes,
        first_per_key(candidates, [hash_column], ARRIVAL),
        hash_column,
        spread_by=entity.id,
    )
    joined = lookup(
        text_variants.drop(ARRIVAL),
        _get_stored_attributes(loaded, entity),
        entity.id,
        keys_like=member_hashes,
    )
    return summarize_each(
        lookup(entity_variants, joined, [entity.id, hash_column], spread_by=ARRIVAL),
        summaries,
    )


def _null_safe_equals_sql(attribute: Attribute) -> str:
    stored = f"stored.{attribute.name}"
    if attribute.keep_empty:
        stored = f"nullif({stored}, '')"
    source = attribute.source
    return f"{value_sql(source) if source.is_text else source.name} <=> {stored}"
