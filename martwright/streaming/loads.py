"""Load dimensions and facts from a stream of staged sales in arrival order.

The warehouse tables are the only state, so keys are retained indefinitely, with no watermark,
and a surrogate key never changes once assigned.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import total
from martwright.model.retail import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    SALES,
    STAGING,
    TABLES,
)
from martwright.model.spec import ARRIVAL, names
from martwright.operators.frames import run_concurrently, union_all
from martwright.operators.lookup import lookup
from martwright.operators.sizing import materialize_for_stats
from martwright.plans import loader
from martwright.plans.ledger import DIGEST, settle, filter_unsettled, with_digest
from martwright.reports.joins import (
    join_products_with_categories,
    join_sales_with_dates,
)
from martwright.sources.catalog import read_staging
from martwright.sources.warehouse import Transaction, Snapshot, Warehouse
from martwright.streaming.backfill import BATCHES, backfill
from martwright.streaming.sink import start_stream

WAITING_SALES = "waiting_sales"

_PRODUCT_HIGH_WATER_MARK = "last_product_offered_to_waiting_sales"


def stream_dim_customer(
    spark: SparkSession, folder: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream the staged sales into an empty customer dimension and return it."""
    staged = read_staging(spark, folder).select(ARRIVAL, *names(CUSTOMER.sources))
    customers = backfill(keep_customers, staged, ARRIVAL, out, batches).read(CUSTOMER)
    return customers.withColumnRenamed(ARRIVAL, "first_arrival_no")


def stream_warehouse_load(
    spark: SparkSession, folder: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream the staged sales into an empty warehouse and return sales by quarter and category."""
    snapshot = backfill(
        keep_warehouse, read_staging(spark, folder), ARRIVAL, out, batches
    )
    return (
        join_sales_with_dates(snapshot)
        .groupBy("year", "quarter", "product_id")
        .agg(
            count("*").alias("sales_count"), total("sale_total_price").alias("revenue")
        )
        .join(join_products_with_categories(snapshot, "category_name"), "product_id")
        .groupBy("year", "quarter", "category_name")
        .agg(
            F.sum("sales_count").alias("sales_count"), total("revenue").alias("revenue")
        )
    )


def keep_customers(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts each micro-batch's new customers into the dimension."""

    def insert_new_customers(draft: Transaction, arrived: DataFrame) -> None:
        loader.load_dimension(draft, loader.Batch.of(draft, arrived), CUSTOMER)

    with warehouse.change() as txn:
        loader.create_tables(txn, [CUSTOMER])
    return start_stream(sales, warehouse, "customers", insert_new_customers, every)


def keep_warehouse(
    sales: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    name: str = "warehouse",
) -> StreamingQuery:
    """Start a stream that stages new sales, inserts new dimension rows and appends the facts.

    Products can arrive late: an otherwise complete sale of an unknown product is held in
    `waiting_sales` with its reserved ID. It is loaded by the first micro-batch in which the product
    is known, unless a batch load processes it first.
    """
    with warehouse.change() as txn:
        loader.create_tables(txn, TABLES)
    return start_stream(sales, warehouse, name, _load_batch, every)


def get_waiting_sales(tables: Snapshot) -> DataFrame:
    """Return the sales still waiting for a product. The table also retains processed sales."""
    return filter_unsettled(tables, tables.read(WAITING_SALES))


def unseen(tables: Snapshot, staged: DataFrame) -> DataFrame:
    """Return the staged rows that are in neither the ledger nor `waiting_sales`."""
    return filter_unsettled(tables, staged, WAITING_SALES)


def _load_batch(draft: Transaction, arrived: DataFrame) -> None:
    # Every scan of a micro-batch decodes all its columns, so scan it only once, to write it.
    staged = with_digest(draft.append(STAGING, arrived, keep=partial(unseen, draft)))
    batch = loader.Batch.of(draft, staged)
    loader.load_tables(draft, batch, DIMENSIONS)

    sales = loader.resolve_fact_records(draft, batch, SALES, DIGEST)
    draft.create(WAITING_SALES, sales.schema)
    released = _get_released_sales(draft)
    products = loader.surrogate_key_lookup(draft, PRODUCT, sales)
    unmatched = draft.append(
        WAITING_SALES, _join_on_product_key(sales, products, "anti")
    )

    facts = loader.resolve_foreign_keys(
        draft, sales.unionByName(released), SALES, keys_like=sales
    )
    processed_dfs = [staged.join(unmatched.select(ARRIVAL), ARRIVAL, "anti"), released]
    write_jobs = [
        partial(draft.append, SALES, facts),
        partial(
            settle, draft, union_all(df.select(ARRIVAL, DIGEST) for df in processed_dfs)
        ),
    ]
    run_concurrently(draft.spark, write_jobs)


def _get_released_sales(draft: Transaction) -> DataFrame:
    """Return the waiting sales whose product was added, by any job, since the last micro-batch."""
    products = draft.read(PRODUCT, PRODUCT.id, *PRODUCT.key)
    last_id = draft.marks.get(_PRODUCT_HIGH_WATER_MARK)
    (draft.marks[_PRODUCT_HIGH_WATER_MARK],) = products.agg(F.max(PRODUCT.id)).first()
    if not draft.was_written(WAITING_SALES):
        return draft.read(WAITING_SALES)
    new_products = (
        products if last_id is None else products.filter(col(PRODUCT.id) > last_id)
    )
    keys = materialize_for_stats(
        new_products.drop(PRODUCT.id).toDF(*names(PRODUCT.key_sources))
    )
    return filter_unsettled(
        draft,
        materialize_for_stats(
            _join_on_product_key(draft.read(WAITING_SALES), keys, "semi")
        ),
    )


def _join_on_product_key(sales: DataFrame, products: DataFrame, how: str) -> DataFrame:
    join_keys = names(PRODUCT.key_sources)
    return lookup(sales, products, join_keys, how, null_safe=True, spread_by=ARRIVAL)
