"""The pet-supply retail model: 50 staged text columns, ten dimensions and one fact table."""

from pyspark.sql.functions import dayofmonth, month, quarter, year
from pyspark.sql.types import DateType, DecimalType, IntegerType

from martwright.model.spec import (
    Attribute,
    DerivedColumn,
    ForeignKey,
    SourceColumn,
    Table,
    names,
)

INT = IntegerType()
DAY = DateType()
MONEY = DecimalType(10, 2)

# Source columns in file order, each with its target type or length limit.
SOURCES = (
    SourceColumn("id"),
    SourceColumn("customer_first_name", limit=100),
    SourceColumn("customer_last_name", limit=100),
    SourceColumn("customer_age", INT),
    SourceColumn("customer_email", limit=200),
    SourceColumn("customer_country", limit=100),
    SourceColumn("customer_postal_code", limit=20),
    SourceColumn("customer_pet_type", limit=50),
    SourceColumn("customer_pet_name", limit=100),
    SourceColumn("customer_pet_breed", limit=100),
    SourceColumn("seller_first_name", limit=100),
    SourceColumn("seller_last_name", limit=100),
    SourceColumn("seller_email", limit=200),
    SourceColumn("seller_country", limit=100),
    SourceColumn("seller_postal_code", limit=20),
    SourceColumn("product_name", limit=200),
    SourceColumn("product_category", limit=100),
    SourceColumn("product_price", MONEY),
    SourceColumn("product_quantity", INT),
    SourceColumn("sale_date", DAY),
    SourceColumn("sale_customer_id"),
    SourceColumn("sale_seller_id"),
    SourceColumn("sale_product_id"),
    SourceColumn("sale_quantity", INT),
    SourceColumn("sale_total_price", MONEY),
    SourceColumn("store_name", limit=200),
    SourceColumn("store_location", limit=100),
    SourceColumn("store_city", limit=100),
    SourceColumn("store_state", limit=100),
    SourceColumn("store_country", limit=100),
    SourceColumn("store_phone", limit=50),
    SourceColumn("store_email", limit=200),
    SourceColumn("pet_category", limit=100),
    SourceColumn("product_weight", DecimalType(10, 2)),
    SourceColumn("product_color", limit=50),
    SourceColumn("product_size", limit=50),
    SourceColumn("product_brand", limit=100),
    SourceColumn("product_material", limit=100),
    SourceColumn("product_description"),
    SourceColumn("product_rating", DecimalType(3, 1)),
    SourceColumn("product_reviews", INT),
    SourceColumn("product_release_date", DAY),
    SourceColumn("product_expiry_date", DAY),
    SourceColumn("supplier_name", limit=200),
    SourceColumn("supplier_contact", limit=200),
    SourceColumn("supplier_email", limit=200),
    SourceColumn("supplier_phone", limit=50),
    SourceColumn("supplier_address", limit=200),
    SourceColumn("supplier_city", limit=100),
    SourceColumn("supplier_country", limit=100),
)
SOURCE_BY_NAME = {source.name: source for source in SOURCES}
TEXT_COLUMNS = names(SOURCES)
TYPED_SOURCES = tuple(source for source in SOURCES if not source.is_text)
LIMITED_SOURCES = tuple(source for source in SOURCES if source.limit)

STAGING = "staging_mock_data"
RECORD_SCHEMA = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
STAGING_SCHEMA = (
    f"arrival_no bigint, file_no bigint, landed_at timestamp_ntz, {RECORD_SCHEMA}"
)

# Warehouse table definitions: columns in schema order, their source mappings, and the natural key.
DATE = Table(
    "dim_date",
    "date_id",
    (
        Attribute("full_date", SOURCE_BY_NAME["sale_date"], required=True),
        DerivedColumn("year", INT, "full_date", year, required=True),
        DerivedColumn("month", INT, "full_date", month, required=True),
        DerivedColumn("day", INT, "full_date", dayofmonth, required=True),
        DerivedColumn("quarter", INT, "full_date", quarter, required=True),
    ),
    key=("full_date",),
)

PET_TYPE = Table(
    "dim_pet_type",
    "type_id",
    (Attribute("type_name", SOURCE_BY_NAME["customer_pet_type"], required=True),),
    key=("type_name",),
)

PET_BREED = Table(
    "dim_pet_breed",
    "breed_id",
    (Attribute("breed_name", SOURCE_BY_NAME["customer_pet_breed"], required=True),),
    key=("breed_name",),
)

CUSTOMER = Table(
    "dim_customer",
    "customer_id",
    (
        Attribute("first_name", SOURCE_BY_NAME["customer_first_name"], keep_empty=True),
        Attribute("last_name", SOURCE_BY_NAME["customer_last_name"], keep_empty=True),
        Attribute("age", SOURCE_BY_NAME["customer_age"]),
        Attribute("email", SOURCE_BY_NAME["customer_email"], required=True),
        Attribute("country", SOURCE_BY_NAME["customer_country"]),
        Attribute("postal_code", SOURCE_BY_NAME["customer_postal_code"]),
    ),
    key=("email",),
)

PET = Table(
    "dim_pet",
    "pet_id",
    (
        ForeignKey(CUSTOMER, required=True),
        Attribute("pet_name", SOURCE_BY_NAME["customer_pet_name"]),
        ForeignKey(PET_TYPE),
        ForeignKey(PET_BREED),
    ),
    key=("customer_id", "pet_name"),
)

SELLER = Table(
    "dim_seller",
    "seller_id",
    (
        Attribute("first_name", SOURCE_BY_NAME["seller_first_name"], keep_empty=True),
        Attribute("last_name", SOURCE_BY_NAME["seller_last_name"], keep_empty=True),
        Attribute("email", SOURCE_BY_NAME["seller_email"], required=True),
        Attribute("country", SOURCE_BY_NAME["seller_country"]),
        Attribute("postal_code", SOURCE_BY_NAME["seller_postal_code"]),
    ),
    key=("email",),
)

STORE = Table(
    "dim_store",
    "store_id",
    (
        Attribute("store_name", SOURCE_BY_NAME["store_name"]),
        Attribute("location", SOURCE_BY_NAME["store_location"]),
        Attribute("city", SOURCE_BY_NAME["store_city"]),
        Attribute("state", SOURCE_BY_NAME["store_state"]),
        Attribute("country", SOURCE_BY_NAME["store_country"]),
        Attribute("phone", SOURCE_BY_NAME["store_phone"]),
        Attribute("email", SOURCE_BY_NAME["store_email"]),
    ),
    key=("store_name", "city"),
    may_be_unknown=("city",),
)

CATEGORY = Table(
    "dim_product_category",
    "category_id",
    (
        Attribute("category_name", SOURCE_BY_NAME["product_category"], required=True),
        Attribute("pet_category", SOURCE_BY_NAME["pet_category"]),
    ),
    key=("category_name", "pet_category"),
    may_be_unknown=("pet_category",),
)

SUPPLIER = Table(
    "dim_supplier",
    "supplier_id",
    (
        Attribute("supplier_name", SOURCE_BY_NAME["supplier_name"], required=True),
        Attribute("contact_name", SOURCE_BY_NAME["supplier_contact"]),
        Attribute("email", SOURCE_BY_NAME["supplier_email"]),
        Attribute("phone", SOURCE_BY_NAME["supplier_phone"]),
        Attribute("address", SOURCE_BY_NAME["supplier_address"]),
        Attribute("city", SOURCE_BY_NAME["supplier_city"]),
        Attribute("country", SOURCE_BY_NAME["supplier_country"]),
    ),
    key=("supplier_name", "city"),
    may_be_unknown=("city",),
)

PRODUCT = Table(
    "dim_product",
    "product_id",
    (
        Attribute("product_name", SOURCE_BY_NAME["product_name"]),
        ForeignKey(CATEGORY),
        ForeignKey(SUPPLIER),
        Attribute("price", SOURCE_BY_NAME["product_price"]),
        Attribute("quantity", SOURCE_BY_NAME["product_quantity"]),
        Attribute("weight", SOURCE_BY_NAME["product_weight"]),
        Attribute("color", SOURCE_BY_NAME["product_color"]),
        Attribute("size", SOURCE_BY_NAME["product_size"]),
        Attribute("brand", SOURCE_BY_NAME["product_brand"]),
        Attribute("material", SOURCE_BY_NAME["product_material"]),
        Attribute("description", SOURCE_BY_NAME["product_description"]),
        Attribute("rating", SOURCE_BY_NAME["product_rating"]),
        Attribute("reviews", SOURCE_BY_NAME["product_reviews"]),
        Attribute("release_date", SOURCE_BY_NAME["product_release_date"]),
        Attribute("expiry_date", SOURCE_BY_NAME["product_expiry_date"]),
    ),
    key=("product_name", "brand"),
    may_be_unknown=("brand",),
)

SALES = Table(
    "fact_sales",
    "sale_id",
    (
        ForeignKey(CUSTOMER, required=True),
        ForeignKey(SELLER, required=True),
        ForeignKey(PRODUCT, required=True),
        ForeignKey(STORE, required=True),
        ForeignKey(DATE, required=True),
        Attribute("sale_quantity", SOURCE_BY_NAME["sale_quantity"]),
        Attribute("sale_total_price", SOURCE_BY_NAME["sale_total_price"]),
    ),
)

DIMENSIONS = (
    DATE,
    PET_TYPE,
    PET_BREED,
    CUSTOMER,
    PET,
    SELLER,
    STORE,
    CATEGORY,
    SUPPLIER,
    PRODUCT,
)
TABLES = (*DIMENSIONS, SALES)

# The business entities in a source record, keyed by the label used in audits.
ENTITIES = {
    "customer": CUSTOMER,
    "pet": PET,
    "seller": SELLER,
    "store": STORE,
    "supplier": SUPPLIER,
    "product": PRODUCT,
}
# Entities whose natural key does not include a foreign key.
SELF_KEYED_ENTITIES = {
    label: table for label, table in ENTITIES.items() if table is not PET
}


def lookup_tables(entity: Table) -> list[Table]:
    """Return the parent tables that only classify an entity, such as a product's category."""
    return [fk.parent for fk in entity.links if fk.parent not in ENTITIES.values()]


def descriptive_attributes(entity: Table) -> list[Attribute]:
    """Return an entity's non-key attributes, plus the attributes of its lookup tables."""
    return entity.details + [
        attribute for table in lookup_tables(entity) for attribute in table.attributes
    ]
