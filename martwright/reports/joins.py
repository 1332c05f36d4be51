"""Joins shared by several reports."""

from pyspark.sql import DataFrame

from martwright.model.retail import CATEGORY, DATE, PRODUCT, SALES
from martwright.operators.lookup import lookup
from martwright.sources.catalog import Tables


def join_sales_with_dates(tables: Tables) -> DataFrame:
    """Inner join the sales facts to the date dimension."""
    sales = tables.read(SALES, *SALES.column_names)
    return lookup(
        sales, tables.read(DATE, *DATE.column_names), DATE.id, spread_by=SALES.id
    )


def join_products_with_categories(
    tables: Tables, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join products to their categories, and select the product id and the given columns."""
    products = tables.read(PRODUCT, *PRODUCT.column_names)
    categories = tables.read(CATEGORY, *CATEGORY.column_names)
    joined = lookup(products, categories, CATEGORY.id, how, spread_by=PRODUCT.id)
    return joined.select(PRODUCT.id, *columns)
