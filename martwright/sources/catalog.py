"""Access to the tables in a published warehouse or an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from martwright.model.retail import STAGING
from martwright.sources.extract import Extract
from martwright.sources.warehouse import Snapshot, Warehouse

Tables = Snapshot | Extract


def open_tables(spark: SparkSession, folder: str) -> Tables:
    warehouse = Warehouse(spark, folder)
    version = warehouse.version()
    return warehouse.snapshot(version) if version else Extract(spark, folder)


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged sales: `arrival_no`, `file_no`, `landed_at` and the 50 string columns."""
    return open_tables(spark, folder).read(STAGING)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register every table in the folder as a temporary view for `spark.sql`."""
    tables = open_tables(spark, folder)
    for name in tables.table_names:
        tables.read(name).createOrReplaceTempView(name)
