"""Functional dependencies between staged columns, used to identify keys and dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode

from martwright.functions.money import safe_divide
from martwright.functions.parsing import all_values_present, values
from martwright.model.retail import ENTITIES, TEXT_COLUMNS, descriptive_attributes
from martwright.model.spec import ARRIVAL, SourceColumn, Table, names
from martwright.operators.agreement import majority_agreement
from martwright.operators.frames import summarize_each, union_all
from martwright.sources.catalog import read_staging

# Columns that look like identifiers, including the source system's own ids.
CANDIDATE_KEYS = (
    "id",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "customer_email",
    "seller_email",
    "store_name",
    "supplier_name",
    "product_name",
    "customer_pet_breed",
)


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each entity and attribute, count the keys that have two or more distinct values.

    This shows what a load discards by keeping only the first record per key. Values are compared
    as raw text, and blanks are ignored.
    """
    staged_df = read_staging(spark, folder)
    return union_all(
        _find_conflicts(staged_df, label, table) for label, table in ENTITIES.items()
    )


def discover_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each candidate key determines every other staged column."""
    return compute_dependency_strengths(
        read_staging(spark, folder), CANDIDATE_KEYS, TEXT_COLUMNS
    )


def compute_dependency_strengths(
    df: DataFrame, determinants: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Return (determinant, dependent, rows_compared, rows_agreeing, strength) for each pair.

    Rows are compared where both columns are non-blank. A row agrees if its dependent value is
    the most frequent one for its determinant value, so a strength of 1 is an exact dependency.
    """
    agreement_df = majority_agreement(df, ARRIVAL, determinants, dependents)
    column_pairs = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(posexplode(lit(list(determinants))).alias("key_no", "determinant"))
        .select("*", posexplode(lit(list(dependents))).alias("column_no", "dependent"))
        .filter("determinant <> dependent")
    )
    return (
        column_pairs.join(agreement_df, ["key_no", "column_no"], "left")
        .drop("key_no", "column_no", "keys_compared")
        .fillna(0)
        .withColumn("strength", safe_divide("rows_agreeing", "rows_compared"))
    )


def _find_conflicts(staged_df: DataFrame, label: str, entity: Table) -> DataFrame:
    """Count conflicting keys per attribute, comparing min and max to avoid a distinct count."""
    sources = [
        SourceColumn(attribute.source.name)
        for attribute in descriptive_attributes(entity)
    ]
    conflicts_by_key = (
        staged_df.filter(all_values_present(entity.naming_sources))
        .select(*values([*entity.key_sources, *sources]))
        .groupBy(*names(entity.key_sources))
        .agg(
            *(expr(f"min({name}) <> max({name}) AS {name}") for name in names(sources))
        )
    )
    summaries = [
        {
            "entity": f"'{label}'",
            "attribute": f"'{name}'",
            "key_count": "count(*)",
            "conflicting_keys": f"count_if({name})",
        }
        for name in names(sources)
    ]
    return summarize_each(conflicts_by_key, summaries)
