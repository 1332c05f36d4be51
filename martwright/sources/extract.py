"""Reader for extracts: plain folders that store each table as `<name>.parquet`.

External systems use this format to export their staged sales, delivered files and current
warehouse tables. Extracts are read-only.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.model import retail
from martwright.model.spec import Attribute, SourceColumn, Table

FILES_SCHEMA = "file_no bigint, file_name string, csv_text string"

_STORED_NAMES = {
    retail.SALES: "wh_fact",
    retail.DATE: "wh_date",
    retail.CUSTOMER: "wh_customer",
    retail.PET: "wh_pet",
    retail.SELLER: "wh_seller",
    retail.STORE: "wh_store",
    retail.CATEGORY: "wh_category",
    retail.SUPPLIER: "wh_supplier",
    retail.PRODUCT: "wh_product",
}

# An extract stores pet types and breeds in one table, with `trait_kind` as the discriminator.
_TRAIT_KINDS = {retail.PET_TYPE: "type", retail.PET_BREED: "breed"}
_TRAITS = Table(
    "wh_pet_trait",
    "trait_id",
    (
        Attribute("trait_kind", SourceColumn("trait_kind")),
        Attribute("trait_name", SourceColumn("trait_name"), required=True),
    ),
    key=("trait_kind", "trait_name"),
)

_STORED_TABLES = [
    *(replace(table, name=name) for table, name in _STORED_NAMES.items()),
    _TRAITS,
]
_BY_NAME = {table.name: table for table in [*retail.TABLES, *_STORED_TABLES]}


class Extract:
    """Exposes an extract under the model's table names, like a warehouse snapshot."""

    table_names = (retail.STAGING, *(table.name for table in retail.TABLES))
    stored_tables = tuple(_STORED_TABLES)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def stored_name(self, table: Table) -> str:
        return (
            _TRAITS.name
            if table in _TRAIT_KINDS
            else _STORED_NAMES.get(table, table.name)
        )

    def read(self, table: Table | str, *columns: str) -> DataFrame:
        """Read a table, selecting all columns or the given expressions, e.g. "email AS buyer"."""
        if table == retail.STAGING:
            df = self._scan("staged_sales", retail.STAGING_SCHEMA)
        else:
            df = self._model_rows(_BY_NAME[str(table)])
        return df.selectExpr(*columns) if columns else df

    def delivered_files(self) -> DataFrame:
        """Return one row per CSV file pending import; `csv_text` is null if the file is missing."""
        return self._scan("sale_files", FILES_SCHEMA)

    def fact_sources(self) -> DataFrame:
        """Return the source file of each stored sale, where lineage was recorded."""
        return self._scan("fact_sources", "sale_id bigint, file_no bigint")

    def file_recalls(self) -> DataFrame:
        """Return the requests to roll back a loaded file."""
        return self._scan(
            "file_recalls", "recall_no bigint, file_no bigint, reason string"
        )

    def _model_rows(self, table: Table) -> DataFrame:
        if table not in _TRAIT_KINDS:
            return self._scan(self.stored_name(table), table.schema)
        traits = self._scan(_TRAITS.name, _TRAITS.schema)
        matching_traits = traits.filter(col("trait_kind") == _TRAIT_KINDS[table])
        return matching_traits.select("trait_id", "trait_name").toDF(
            *table.column_names
        )

    def _scan(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")
