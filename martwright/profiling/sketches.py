"""Single-pass, fixed-memory approximations for when exact profiling is too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    xxhash64,
)

from martwright.functions.parsing import all_values_present, values
from martwright.model.retail import SALES, SELF_KEYED_ENTITIES, TEXT_COLUMNS
from martwright.model.spec import Table
from martwright.operators.frames import cells, union_all, with_column_names
from martwright.operators.lookup import lookup
from martwright.reports.joins import join_products_with_categories
from martwright.sources.catalog import open_tables, read_staging

# 2^14 registers per column, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a key's count is below 0.1% of the rows.
_MAX_KEYS_TRACKED = 3_000
# Midpoint between 1% of rows (keys that must be reported) and 0.5% (below which they must not be).
_HEAVY_HITTER_THRESHOLD = 0.0075
_NUM_MERGE_BUCKETS = 512


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each staged column's non-blank rows, and estimate their distinct values."""
    cardinalities = (
        cells(read_staging(spark, folder), TEXT_COLUMNS)
        .filter("value <> ''")
        .withColumn("merger", _merge_bucket())
        .groupBy("column_no", "merger")
        .agg(
            count("*").alias("filled_rows"),
            hll_sketch_agg(xxhash64("value"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return with_column_names(cardinalities, TEXT_COLUMNS, "left").fillna(0)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: natural keys in about 1% or more of staged sales, e.g. shared accounts."""
    staged_df = read_staging(spark, folder)

    def select_entity_keys(label: str, entity: Table) -> DataFrame:
        key_json = to_json(array(*values(entity.key_sources)))
        keyed_df = staged_df.filter(all_values_present(entity.naming_sources))
        return keyed_df.select(lit(label).alias("entity"), key_json.alias("key"))

    top_k_sql = f"approx_top_k_estimate(sketch, {int(1 / _HEAVY_HITTER_THRESHOLD)})"
    key_parts = from_json("item", "array<string>")
    return (
        union_all(select_entity_keys(*entity) for entity in SELF_KEYED_ENTITIES.items())
        .withColumn("merger", _merge_bucket())
        .groupBy("entity", "merger")
        .agg(expr(f"approx_top_k_accumulate(key, {_MAX_KEYS_TRACKED}) AS sketch"))
        .groupBy("entity")
        .agg(expr(f"approx_top_k_combine(sketch, {_MAX_KEYS_TRACKED}) AS sketch"))
        .selectExpr("entity", f"inline({top_k_sql})")
        .filter(
            col("count")
            >= staged_df.select(count("*")).scalar() * _HEAVY_HITTER_THRESHOLD
        )
        .select("entity", get(key_parts, 0), get(key_parts, 1), "count")
        .toDF("entity", "key_1", "key_2", "rows_estimate")
    )


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the sale totals in each category."""
    tables = open_tables(spark, folder)
    sales = tables.read(SALES, "sale_id", "product_id", "sale_total_price").dropna()
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "sale_total_price", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(
            sales, join_products_with_categories(tables, "category_name"), "product_id"
        )
        .groupBy("category_name")
        .agg(
            count("*").alias("sales_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def _merge_bucket() -> Column:
    """Return the bucket for a two-stage merge, so no task gets a sketch from every input split."""
    return spark_partition_id() % _NUM_MERGE_BUCKETS
