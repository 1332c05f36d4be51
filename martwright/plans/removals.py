"""Data removal jobs: retract sales from recalled files and erase inactive customers' PII."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, lit, when

from martwright.model.retail import CUSTOMER, DIMENSIONS, PET, SALES, STAGING, TABLES
from martwright.operators.frames import run_concurrently
from martwright.operators.lookup import lookup
from martwright.plans.incremental import copy_missing
from martwright.reports.joins import join_sales_with_dates
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.extract import Extract
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

RETRACTED_SALES = "retracted_sales"
UNMATCHED_RECALLS = "unmatched_recalls"

_PII_COLUMNS = ("first_name", "last_name", "age", "postal_code")
_IS_ERASED_COPY = "is_erased_copy"


def retract_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Move sales from the extract's recalled files to `retracted_sales` and return all sales.

    Each row has its `file_no`, a `retracted` flag and the first `recall_no` for its file. If `out`
    is given, any dimensions missing from it are copied over unchanged.
    """
    source = Extract(spark, folder)
    with Warehouse(spark, out).change() as txn:
        facts = (txn if SALES in txn else source).read(SALES)
        retract_sales(txn, facts, source.fact_sources(), source.file_recalls())
        copy_missing(txn, source, DIMENSIONS if out else [])

    remaining = txn.read(SALES).join(source.fact_sources(), SALES.id, "left")
    return remaining.unionByName(
        txn.read(RETRACTED_SALES), allowMissingColumns=True
    ).selectExpr(
        *SALES.column_names,
        "file_no",
        "recall_no IS NOT NULL AS retracted",
        "recall_no",
    )


def retract_sales(
    txn: Transaction, facts: DataFrame, lineage: DataFrame, recalls: DataFrame
) -> None:
    """Write `facts` without the sales that `lineage` (sale_id, file_no) maps to a recalled file.

    Those sales go to `retracted_sales`, and recalls that match no sale go to `unmatched_recalls`.
    Ids are preserved, and reapplying a recall changes neither sales table.
    """
    recalled_files = recalls.groupBy("file_no").agg(
        F.min("recall_no").alias("recall_no")
    )
    retracted = materialize(
        facts.join(lookup(lineage, recalled_files, "file_no"), SALES.id)
    )
    if RETRACTED_SALES not in txn or not retracted.isEmpty():
        remaining = facts.join(retracted.select(SALES.id), SALES.id, "anti")
        jobs = [
            partial(txn.replace, SALES, remaining),
            partial(txn.append, RETRACTED_SALES, retracted),
        ]
        run_concurrently(txn.spark, jobs)

    matched = txn.read(RETRACTED_SALES, "file_no").distinct()
    if count := txn.replace(
        UNMATCHED_RECALLS, recalls.join(matched, "file_no", "anti")
    ).count():
        logger.warning(
            "%d recalls match no sale; see table %s", count, UNMATCHED_RECALLS
        )


def erase_inactive_customers(
    spark: SparkSession, folder: str, out: str | None = None, retention_days: int = 730
) -> DataFrame:
    """Copy the customer and pet tables with the PII of inactive customers erased.

    A customer is active if they made a purchase within `retention_days` of the latest sale, or
    appear in staging. Inactive customers keep their id and country, preserving referential
    integrity for sales, and their pet rows are removed. Returns the written customers with `erased`
    and `pets_removed` columns.

    A warehouse retains earlier versions, so `out` must be new or created by this job. All other
    tables are copied to it unchanged. Erased values are never written, even to scratch files.
    """
    source = open_tables(spark, folder)
    inactive = materialize(_inactive_customers(source, retention_days))
    is_erased = col("erased")
    masked_cols = {name: when(~is_erased, col(name)) for name in _PII_COLUMNS}
    masked_cols["email"] = when(
        is_erased, concat(lit("erased-"), CUSTOMER.id)
    ).otherwise(col("email"))

    def add_erasure_status(customers: DataFrame) -> DataFrame:
        joined = customers.join(inactive, CUSTOMER.id, "left")
        return joined.fillna({"erased": False, "pets_removed": 0})

    existing = source.read(CUSTOMER)
    tables = {
        CUSTOMER: add_erasure_status(existing)
        .withColumns(masked_cols)
        .select(*existing.columns),
        PET: lookup(source.read(PET), inactive, CUSTOMER.id, "anti", spread_by=PET.id),
    }
    with Warehouse(spark, out).change() as txn:
        if txn.table_names and not txn.marks.get(_IS_ERASED_COPY):
            raise ValueError(
                f"the earlier versions of {out} would keep the erased values"
            )
        txn.marks[_IS_ERASED_COPY] = True
        run_concurrently(
            spark, [partial(txn.replace, *entry) for entry in tables.items()]
        )
        if out and STAGING not in txn:
            copy_missing(txn, source, TABLES)
            txn.append(STAGING, source.read(STAGING))
    return add_erasure_status(txn.read(CUSTOMER, *CUSTOMER.column_names))


def _inactive_customers(source: Tables, retention_days: int) -> DataFrame:
    """Return (customer_id, erased, pets_removed) for each inactive customer."""
    last_sales = materialize(
        join_sales_with_dates(source)
        .groupBy(CUSTOMER.id)
        .agg(F.max("full_date").alias("last_sale"))
    )
    latest_sale_date = last_sales.select(F.max("last_sale")).scalar()
    recent_customers = last_sales.filter(
        datediff(latest_sale_date, "last_sale") < retention_days
    )
    staged_emails = (
        source.read(STAGING, "customer_email AS email").filter("email <> ''").distinct()
    )
    pet_counts = (
        source.read(PET).groupBy(CUSTOMER.id).agg(F.count("*").alias("pets_removed"))
    )
    return (
        source.read(CUSTOMER, CUSTOMER.id, "email")
        .join(staged_emails, "email", "anti")
        .join(recent_customers, CUSTOMER.id, "anti")
        .join(pet_counts, CUSTOMER.id, "left")
        .select(CUSTOMER.id, lit(True).alias("erased"), "pets_removed")
    )
