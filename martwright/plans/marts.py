"""Data marts for downstream consumers: denormalized dimensions, wide tables and samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64

from martwright.functions.money import coalesce_zero, total
from martwright.model import retail
from martwright.model.retail import CATEGORY, CUSTOMER, PET, PRODUCT, SALES, SUPPLIER
from martwright.model.spec import Table
from martwright.operators.frames import run_concurrently
from martwright.operators.lookup import lookup
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.filesystem import Location
from martwright.sources.warehouse import Transaction, Warehouse

STAR_PRODUCT = "star_product"
WIDE_SALES = "wide_sales"


def build_star_product(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the product dimension denormalized with its category and supplier attributes.

    Products with a dangling foreign key are kept, with nulls for the missing attributes.
    """
    with Warehouse(spark, out).change() as txn:
        return txn.replace(
            STAR_PRODUCT, _denormalize_products(open_tables(spark, folder))
        )


def export_wide_sales(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write every fact with its dimension attributes and register the SQL view `wide_sales`.

    Sales with a dangling foreign key are kept, with nulls for the missing attributes.
    """
    source = open_tables(spark, folder)
    dimensions = [
        source.read(retail.DATE, "date_id", "full_date", "year"),
        source.read(
            CUSTOMER,
            "customer_id",
            "email AS customer_email",
            "country AS customer_country",
        ),
        source.read(retail.SELLER, "seller_id", "email AS seller_email"),
        source.read(
            retail.STORE,
            "store_id",
            "store_name",
            "city AS store_city",
            "country AS store_country",
        ),
        _denormalize_products(source).select(
            "product_id", *PRODUCT.key, *CATEGORY.key, "supplier_name"
        ),
    ]
    attribute_cols = [
        name for dimension in dimensions for name in dimension.columns[1:]
    ]
    wide = _denormalize(source.read(SALES), SALES, dimensions)
    wide = wide.select("sale_id", *attribute_cols, "sale_quantity", "sale_total_price")

    with Warehouse(spark, out).change() as txn:
        written = txn.replace(WIDE_SALES, wide)
    written.createOrReplaceTempView(WIDE_SALES)
    return spark.table(WIDE_SALES)


def sample_warehouse(
    spark: SparkSession, folder: str, out: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a referentially consistent warehouse sample for a fraction of the customers.

    Customers are sampled deterministically by a hash of their id. The sample includes all their
    sales and pets, and every row those reference. Returns the sampled customers with their sales
    count, pet count and revenue.
    """
    if out and str(Location(spark, out)) == str(Location(spark, folder)):
        raise ValueError(
            "a sample would replace the warehouse it is taken from; give another out"
        )
    source = open_tables(spark, folder)
    is_sampled = pmod(xxhash64("customer_id"), lit(2**32)) < fraction * 2**32

    with Warehouse(spark, out).change(from_empty=True) as txn:
        customers = txn.append(CUSTOMER, source.read(CUSTOMER).filter(is_sampled))
        jobs = []
        for table in (SALES, PET):
            candidates = source.read(table).filter(is_sampled)
            sampled = lookup(
                candidates, customers.select("customer_id"), "customer_id", "semi"
            )
            jobs.append(partial(_copy_with_parents, source, txn, table, sampled))
        run_concurrently(spark, jobs)

    sales_totals = (
        txn.read(SALES)
        .groupBy("customer_id")
        .agg(
            count("*").alias("sales_count"), total("sale_total_price").alias("revenue")
        )
    )
    pet_counts = txn.read(PET).groupBy("customer_id").agg(count("*").alias("pets"))
    return (
        customers.join(sales_totals, "customer_id", "left")
        .join(pet_counts, "customer_id", "left")
        .fillna(0, ["sales_count", "pets"])
        .select(
            "customer_id",
            "email",
            "sales_count",
            "pets",
            coalesce_zero("revenue").alias("revenue"),
        )
    )


def _copy_with_parents(
    source: Tables, draft: Transaction, table: Table, rows: DataFrame
) -> None:
    """Write `rows`, then recursively copy referenced rows for parent tables not yet written."""
    written = draft.append(table, rows)
    jobs = []
    for parent in (fk.parent for fk in table.links if fk.parent not in draft):
        referenced = source.read(parent).join(
            written.select(parent.id).distinct(), parent.id, "semi"
        )
        jobs.append(partial(_copy_with_parents, source, draft, parent, referenced))
    run_concurrently(source.spark, jobs)


def _denormalize_products(source: Tables) -> DataFrame:
    supplier_exprs = (
        f"{attr.name} AS {attr.source.name}" for attr in SUPPLIER.attributes
    )
    suppliers = source.read(SUPPLIER, "supplier_id", *supplier_exprs)
    categories = source.read(CATEGORY, *CATEGORY.column_names)
    return _denormalize(
        source.read(PRODUCT, *PRODUCT.column_names), PRODUCT, [categories, suppliers]
    )


def _denormalize(
    rows: DataFrame, table: Table, dimensions: list[DataFrame]
) -> DataFrame:
    """Replace foreign keys with dimension attributes, joining on each dimension's first column."""
    wide = rows
    for dimension in dimensions:
        join_key = dimension.columns[0]
        wide = lookup(
            wide, dimension, join_key, "left", spread_by=table.id, keys_like=rows
        ).drop(join_key)
    return wide
