"""Builders for small extracts and CSV files. All people, companies and addresses are fictional."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.model import retail
from martwright.model.retail import TEXT_COLUMNS

SCHEMAS = {
    "staged_sales": pa.schema(
        {
            "arrival_no": pa.int64(),
            "file_no": pa.int64(),
            "landed_at": pa.timestamp("us"),
        }
        | dict.fromkeys(TEXT_COLUMNS, pa.string())
    ),
    "sale_files": pa.schema(
        {"file_no": "int64", "file_name": "string", "csv_text": "string"}
    ),
    "wh_pet_trait": pa.schema(
        {"trait_id": "int64", "trait_kind": "string", "trait_name": "string"}
    ),
    "fact_sources": pa.schema({"sale_id": "int64", "file_no": "int64"}),
    "file_recalls": pa.schema(
        {"recall_no": "int64", "file_no": "int64", "reason": "string"}
    ),
    "wh_fact": to_arrow_schema(retail.SALES.schema),
    "wh_date": to_arrow_schema(retail.DATE.schema),
    "wh_customer": to_arrow_schema(retail.CUSTOMER.schema),
    "wh_pet": to_arrow_schema(retail.PET.schema),
    "wh_seller": to_arrow_schema(retail.SELLER.schema),
    "wh_store": to_arrow_schema(retail.STORE.schema),
    "wh_category": to_arrow_schema(retail.CATEGORY.schema),
    "wh_supplier": to_arrow_schema(retail.SUPPLIER.schema),
    "wh_product": to_arrow_schema(retail.PRODUCT.schema),
}

_VALID_SALE = {name: name.split("_")[-1] for name in TEXT_COLUMNS} | {
    "customer_first_name": "Ann",
    "customer_last_name": "Lee",
    "customer_age": "30",
    "customer_email": "ann@example.com",
    "customer_pet_type": "cat",
    "customer_pet_name": "Tom",
    "customer_pet_breed": "Manx",
    "seller_email": "sam@example.org",
    "product_name": "Kibble",
    "product_brand": "Acme",
    "product_category": "Food",
    "pet_category": "Cats",
    "product_price": "5.00",
    "product_quantity": "40",
    "product_weight": "1.5",
    "product_rating": "4.5",
    "product_reviews": "12",
    "product_release_date": "1/1/2020",
    "product_expiry_date": "1/1/2030",
    "sale_date": "3/7/2024",
    "sale_quantity": "2",
    "sale_total_price": "10.00",
    "store_name": "Corner Shop",
    "store_city": "Northby",
    "supplier_name": "Feed Mills",
    "supplier_city": "Southby",
}


def make_sale(**overrides):
    """Build a sale record from valid defaults and the given overrides."""
    return _VALID_SALE | overrides


def make_staged_rows(*sales):
    """Convert sale records to staging rows, assigning `arrival_no` in argument order."""
    ingestion_metadata = {"file_no": 1, "landed_at": datetime(2024, 3, 8)}
    return [
        {"arrival_no": 10 * n} | ingestion_metadata | record
        for n, record in enumerate(sales, 1)
    ]


def format_csv_field(value, always_quote=False):
    if value is None:
        return ""
    if always_quote or value == "" or any(char in value for char in '",\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def csv_text(sales, line_end="\n", always_quote=False):
    records = [
        TEXT_COLUMNS,
        *([record[name] for name in TEXT_COLUMNS] for record in sales),
    ]
    lines = (
        ",".join(format_csv_field(value, always_quote) for value in record)
        for record in records
    )
    return "".join(line + line_end for line in lines)


def files(*names_and_texts):
    """Build `sale_files` rows from (name, text) pairs, assigning `file_no` in argument order."""
    return [
        {"file_no": 10 * n, "file_name": name, "csv_text": text}
        for n, (name, text) in enumerate(names_and_texts, 1)
    ]


def write_extract(folder: Path, **tables) -> str:
    assert set(tables) <= set(SCHEMAS)
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
