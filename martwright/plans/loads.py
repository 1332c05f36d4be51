"""Jobs that load a single table from staging, after loading the tables it references.

Every job reads the staged sales in `folder`, writes to the warehouse at `out`, and returns the
written table. Jobs are idempotent: rerunning with the same `out` adds no rows and changes no ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martwright.model import retail
from martwright.model.spec import ARRIVAL, Table, names, with_ancestors
from martwright.operators.frames import run_concurrently
from martwright.operators.lookup import lookup
from martwright.operators.ordering import number_rows
from martwright.plans import loader
from martwright.plans.loader import Batch, load_and_report
from martwright.sources.catalog import Tables, open_tables, read_staging
from martwright.sources.warehouse import Snapshot, Warehouse

# Aliases for a parent's natural key columns when they are joined onto a child table.
_KEY_LABELS = {
    retail.CUSTOMER: ("customer_email",),
    retail.SELLER: ("seller_email",),
    retail.STORE: ("store_name", "store_city"),
    retail.SUPPLIER: ("supplier_name", "supplier_city"),
}


def load_dim_date(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one row per distinct sale date, regardless of the source date format."""
    return _load_and_read(spark, folder, out, retail.DATE)


def load_dim_pet_type(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the distinct types of customers' pets."""
    return _load_and_read(spark, folder, out, retail.PET_TYPE)


def load_dim_pet_breed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the distinct breeds of customers' pets, regardless of pet type."""
    return _load_and_read(spark, folder, out, retail.PET_BREED)


def load_dim_customer(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one customer per email, using the attributes of the first record with that email."""
    return _load_and_read(spark, folder, out, retail.CUSTOMER)


def load_dim_pet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load one pet per owner and name, from the first record with both a type and a breed."""
    return _load_and_read(spark, folder, out, retail.PET)


def load_dim_seller(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one seller per email, using the attributes of the first record with that email."""
    return _load_and_read(spark, folder, out, retail.SELLER)


def load_dim_store(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one store per name and city. The city may be null."""
    return _load_and_read(spark, folder, out, retail.STORE)


def load_dim_product_category(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the distinct pairs of product category and animal type. The animal type may be null."""
    return _load_and_read(spark, folder, out, retail.CATEGORY)


def load_dim_supplier(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one supplier per name and city. The city may be null."""
    return _load_and_read(spark, folder, out, retail.SUPPLIER)


def load_dim_product(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one product per name and brand, from the first record with a category and supplier."""
    return _load_and_read(spark, folder, out, retail.PRODUCT)


def load_fact_sales(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load one fact per staged sale whose five foreign keys resolve.

    Identical sales are not deduplicated, and totals are copied from the source. The natural keys in
    the result are reused from the load's own join. Dimensions are only joined again when there are
    facts from earlier runs.
    """
    fact_table = retail.SALES
    tables = with_ancestors(retail.SALES)
    with Warehouse(spark, out).change() as txn:
        had_facts = txn.was_written(fact_table)
        batch = Batch.of(txn, read_staging(spark, folder))
        loader.create_tables(txn, [fact_table])
        jobs = [
            partial(loader.load_tables, txn, batch, tables[:-1]),
            partial(loader.report_faults, txn, batch, tables),
        ]
        run_concurrently(spark, jobs)
        inserted = loader.load_facts(txn, batch, fact_table, keep_keys=not had_facts)
    if had_facts:
        return with_parent_keys(
            txn, fact_table, txn.read(fact_table, *fact_table.column_names, ARRIVAL)
        )
    key_exprs = [
        f"{source} AS {alias}"
        for parent in (fk.parent for fk in fact_table.links)
        for source, alias in zip(
            names(parent.key_sources), _KEY_LABELS.get(parent, parent.key)
        )
    ]
    return inserted.selectExpr(*fact_table.column_names, ARRIVAL, *key_exprs)


def assign_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign contiguous ids to staged rows in arrival order, after the highest stored sale id."""
    tables = open_tables(spark, folder)
    last_id = (
        tables.read(retail.SALES).select(coalesce(F.max("sale_id"), lit(0))).scalar()
    )
    numbered = number_rows(tables.read(retail.STAGING, ARRIVAL), [ARRIVAL], "position")
    return numbered.select(ARRIVAL, (col("position") + last_id).alias("sale_id"))


def load_with_ancestors(
    warehouse: Warehouse, staged: DataFrame, table: Table
) -> Snapshot:
    """Load a table and all its ancestor tables in a single transaction."""
    with warehouse.change() as txn:
        load_and_report(txn, Batch.of(txn, staged), with_ancestors(table))
    return txn


def with_parent_keys(tables: Tables, table: Table, df: DataFrame) -> DataFrame:
    """Join `df` to each parent table on its foreign key and add the parent's natural key."""
    enriched = df
    for parent in (fk.parent for fk in table.links):
        keys = tables.read(parent, parent.id, *parent.key)
        aliased_keys = keys.toDF(parent.id, *_KEY_LABELS.get(parent, parent.key))
        enriched = lookup(
            enriched, aliased_keys, parent.id, spread_by=table.id, keys_like=df
        )
    return enriched


def _load_and_read(
    spark: SparkSession, folder: str, out: str | None, table: Table
) -> DataFrame:
    snapshot = load_with_ancestors(
        Warehouse(spark, out), read_staging(spark, folder), table
    )
    return with_parent_keys(snapshot, table, snapshot.read(table, *table.column_names))
