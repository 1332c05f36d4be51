"""Incremental loads that merge a staged batch into an existing warehouse.

Every job reads the batch in `folder` and updates the warehouse at `out`. Tables missing from `out`
are first copied from `folder`. Existing ids never change, and jobs are idempotent: rerunning with
the same batch has no effect.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from martwright.functions.parsing import all_values_present, value_sql, values
from martwright.model.retail import (
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    STAGING,
    STORE,
    SUPPLIER,
    TABLES,
)
from martwright.model.spec import ARRIVAL, Attribute, Table, names, with_ancestors
from martwright.operators.frames import run_concurrently
from martwright.operators.lookup import anti_join, lookup
from martwright.plans.loader import (
    SERIAL,
    Batch,
    create_tables,
    load_and_report,
    load_dimension,
    load_tables,
    reserve_ids,
)
from martwright.plans.loads import with_parent_keys
from martwright.reports.sizes import count_each
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, Warehouse


def append_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the batch's new dimension rows and all its facts; return row count changes by table."""
    source = open_tables(spark, folder)
    warehouse = init_working_copy(source, TABLES, out)
    before = warehouse.snapshot()
    with warehouse.change() as txn:
        load_and_report(txn, Batch.of(txn, source.read(STAGING)), TABLES)

    old_counts, new_counts = (
        count_each({t.name: state.read(t) for t in TABLES}) for state in (before, txn)
    )
    return (
        old_counts.toDF("tbl", "rows_before")
        .join(new_counts.toDF("tbl", "rows_after"), "tbl")
        .selectExpr(
            "tbl", "rows_before", "rows_after - rows_before AS rows_added", "rows_after"
        )
    )


def append_new_customers(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Insert new customers without updating existing ones; return all with an `is_new` flag."""
    source = open_tables(spark, folder)
    with init_working_copy(source, [CUSTOMER], out).change() as txn:
        existing = txn.read(CUSTOMER).withColumn("is_new", lit(False))
        inserted = load_dimension(txn, Batch.of(txn, source.read(STAGING)), CUSTOMER)
    return existing.unionByName(inserted.withColumn("is_new", lit(True))).drop(ARRIVAL)


def append_new_products(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Insert and return new products, loading their categories and suppliers first.

    `stored_category_id` and `stored_supplier_id` are null where the parent is also new.
    """
    source = open_tables(spark, folder)
    warehouse = init_working_copy(source, with_ancestors(PRODUCT), out)
    before = warehouse.snapshot()
    with warehouse.change() as txn:
        batch = Batch.of(txn, source.read(STAGING))
        load_tables(txn, batch, [CATEGORY, SUPPLIER])
        inserted = load_dimension(txn, batch, PRODUCT)

    product_keys = inserted.select(PRODUCT.id, *PRODUCT.key, CATEGORY.id, SUPPLIER.id)
    products = with_parent_keys(txn, PRODUCT, product_keys)
    for parent in (CATEGORY, SUPPLIER):
        max_existing_id = before.read(parent).select(F.max(parent.id)).scalar()
        existing_id = when(col(parent.id) <= max_existing_id, col(parent.id))
        products = products.withColumn(f"stored_{parent.id}", existing_id)
    return products


def upsert_stores(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update changed stores and insert new ones; return all stores with the action taken."""
    source = open_tables(spark, folder)
    with init_working_copy(source, [STORE], out).change() as txn:
        return upsert(txn, Batch.of(txn, source.read(STAGING)), STORE)


def init_working_copy(
    source: Tables, tables: Sequence[Table], out: str | None
) -> Warehouse:
    """Return the warehouse at `out` after copying any missing `tables` from `source`."""
    warehouse = Warehouse(source.spark, out)
    with warehouse.change() as txn:
        copy_missing(txn, source, tables)
    return warehouse


def copy_missing(draft: Transaction, source: Tables, tables: Sequence[Table]) -> None:
    missing = [t for t in tables if t not in draft and t.name in source.table_names]
    create_tables(draft, missing)
    run_concurrently(
        source.spark, [partial(draft.append, t, source.read(t)) for t in missing]
    )


def upsert(draft: Transaction, batch: Batch, table: Table) -> DataFrame:
    """Upsert a batch into a dimension with no foreign keys, keeping no history (SCD Type 1).

    Each attribute takes its own latest non-blank value, so blanks never overwrite earlier data.
    Returns the updated dimension with each row's `stored_id` (null for new rows) and `action`:
    `inserted`, `updated` or `unchanged`.
    """
    detail_cols = names(table.details)
    min_aggs = [F.min(name).alias(name) for name in (ARRIVAL, SERIAL)]
    latest = materialize(latest_values(batch.rows, table, table.details, *min_aggs))
    latest = latest.withColumnsRenamed(dict(zip(names(table.key_sources), table.key)))

    existing = draft.read(table)
    updates = latest.select(*table.key, struct(*detail_cols).alias("latest"))
    merged_cols = {name: coalesce(f"latest.{name}", name) for name in detail_cols}
    is_unchanged = struct(*merged_cols.values()).eqNullSafe(struct(*detail_cols))
    merged = lookup(existing, updates, table.key, "left", null_safe=True).withColumns(
        {
            **merged_cols,
            "stored_id": col(table.id),
            "action": when(is_unchanged, "unchanged").otherwise("updated"),
        }
    )
    inserted = anti_join(latest, existing, table.key).select(
        "*", reserve_ids(draft, batch, table), lit("inserted").alias("action")
    )

    output_cols = [table.id, "stored_id", *names(table.attributes), "action"]
    combined = merged.unionByName(inserted, allowMissingColumns=True)
    result = materialize(combined.select(*output_cols, ARRIVAL))
    draft.replace(table, result.select(*table.column_names, ARRIVAL))
    return result.select(*output_cols)


def latest_values(
    staged: DataFrame,
    table: Table,
    attributes: Sequence[Attribute],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per staged natural key, with the latest non-null value of each attribute."""
    typed_cols = {attr.name: expr(value_sql(attr.source)) for attr in attributes}
    latest_aggs = [
        expr(f"max_by({c}, if({c} IS NULL, NULL, {ARRIVAL})) AS {c}")
        for c in typed_cols
    ]
    valid_rows = staged.filter(all_values_present(table.naming_sources)).withColumns(
        typed_cols
    )
    return valid_rows.groupBy(*values(table.key_sources)).agg(*latest_aggs, *aggregates)
