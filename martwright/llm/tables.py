"""Read tables from a corpus folder and deduplicate rows by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from martwright.operators.sizing import repartition_to_cores
from martwright.sources.filesystem import escape_globs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_globs(f"{folder}/{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use all cores."""
    return repartition_to_cores(read_table(spark, folder, "documents"), "doc_id")


def deduplicate_by_id(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Return `key`, cast to bigint, and `value_columns`, with one row per non-null id.

    For duplicate ids, the row with the maximum values is kept. The duplicate check reads only the
    id column, so a table with unique ids is not shuffled.
    """
    df = df.select(col(key).cast("bigint"), *value_columns).filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    return (
        df.groupBy(key)
        .agg(F.max(struct(*value_columns)).alias("row"))
        .select(key, "row.*")
    )
