"""Warehouse repair jobs. Each repair commits all affected tables in a single transaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from martwright.model.retail import (
    CATEGORY,
    PET,
    PRODUCT,
    SALES,
    STORE,
    SUPPLIER,
    TABLES,
)
from martwright.model.spec import Table, names
from martwright.operators.frames import run_concurrently, union_all
from martwright.operators.lookup import anti_join, lookup
from martwright.plans.incremental import copy_missing
from martwright.quality.constraints import orphans
from martwright.reports.sizes import count_each
from martwright.sources.catalog import Tables, open_tables
from martwright.sources.filesystem import Location
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import (
    STREAMS_FOLDER,
    Transaction,
    Snapshot,
    Warehouse,
)

# Maps each dimension that a faulty reload can duplicate to the table that references it.
_CHILD_OF = {STORE: SALES, PRODUCT: SALES, SUPPLIER: PRODUCT, CATEGORY: PRODUCT}


def merge_duplicate_members(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deduplicate dimensions, keeping the lowest id per natural key and remapping foreign keys.

    Writes the four dimensions and the fact table to `out`, and copies any other tables missing
    there. Returns one row per removed member, with the surviving id and the number of remapped
    references. No sales are added or dropped.
    """
    source = open_tables(spark, folder)
    duplicate_dfs = run_concurrently(
        spark, [partial(_find_duplicates, source, table) for table in _CHILD_OF]
    )
    duplicates = dict(zip(_CHILD_OF, duplicate_dfs))

    with Warehouse(spark, out).change() as txn:
        repaired = {
            table: _apply_repairs(source, table, duplicates)
            for table in (*_CHILD_OF, SALES)
        }
        run_concurrently(
            spark, [partial(txn.replace, *entry) for entry in repaired.items()]
        )
        copy_missing(txn, source, TABLES)
    return union_all(
        _summarize_id_remaps(source, table, df) for table, df in duplicates.items()
    )


def set_aside_orphans(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Restore referential integrity in the fact, pet and product tables without losing rows.

    Rows with a null or dangling required foreign key are quarantined, unchanged, in the table
    `orphaned_<name>`. Dangling optional foreign keys are set to null. Returns the number of
    unchanged, cleared and quarantined rows per table. The other dimensions are copied to `out`
    if they are missing there.
    """
    source = open_tables(spark, folder)
    missing_ids = materialize(orphans(source))
    classified = {
        table: _with_repair_action(source, table, missing_ids)
        for table in (SALES, PET, PRODUCT)
    }

    with Warehouse(spark, out).change() as txn:
        jobs = [
            partial(
                copy_missing,
                txn,
                source,
                [table for table in TABLES if table not in classified],
            )
        ]
        for table, df in classified.items():
            columns = source.read(table).columns
            repaired_fks = {
                fk: when(~col(f"{fk}_dangles"), col(fk)) for fk in names(table.links)
            }
            valid_df = (
                df.filter("action <> 'set_aside'")
                .withColumns(repaired_fks)
                .select(*columns)
            )
            orphaned_df = df.filter("action = 'set_aside'").select(*columns)
            quarantine_table = f"orphaned_{table}"
            if quarantine_table in txn:
                orphaned_df = anti_join(
                    orphaned_df, txn.read(quarantine_table), [table.id]
                )
            jobs += [
                partial(txn.replace, table, valid_df),
                partial(txn.append, quarantine_table, orphaned_df),
            ]
        run_concurrently(spark, jobs)

    actions = union_all(
        df.select(lit(source.stored_name(table)).alias("table_name"), "action")
        for table, df in classified.items()
    )
    return actions.groupBy("table_name", "action").agg(count("*").alias("row_count"))


def compact_tables(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Compact each table in `folder` into a single folder in `out` and return the row counts.

    Appends and streams leave many small files, which Spark coalesces on read. Pass the same
    folder twice to compact in place. If the input is an extract, it is converted to a warehouse.
    Partitioned tables keep their partitioning. Load progress and stream checkpoints are copied,
    so both can resume in the copy. Any existing contents of `out` are replaced.
    """
    source = open_tables(spark, folder)
    with Warehouse(spark, out).change(from_empty=True) as txn:
        if isinstance(source, Snapshot):
            jobs = [partial(txn.rewrite, name, source) for name in source.table_names]
            _copy_stream_progress(source, txn)
        else:
            jobs = [
                partial(txn.append, name, source.read(name))
                for name in source.table_names
            ]
        run_concurrently(spark, jobs)
    return count_each({name: txn.read(name) for name in txn.table_names})


def _copy_stream_progress(source: Snapshot, txn: Transaction) -> None:
    txn.marks |= source.marks
    source_dir, target_dir = (
        Location(source.spark, f"{tables.root}/{STREAMS_FOLDER}")
        for tables in (source, txn)
    )
    if source_dir.exists() and str(source_dir) != str(target_dir):
        source_dir.copy_to(target_dir)


def _with_repair_action(
    source: Tables, table: Table, missing_ids: DataFrame
) -> DataFrame:
    """Add each row's repair `action`, joining the small set of missing ids instead of the parents."""
    df = stored_df = source.read(table)
    table_missing_ids = missing_ids.filter(
        col("table_name") == source.stored_name(table)
    )
    for fk in names(table.links):
        dangling_ids = table_missing_ids.filter(col("column_name") == fk)
        dangling_ids = dangling_ids.selectExpr(
            f"missing_id AS {fk}", f"true AS {fk}_dangles"
        )
        df = lookup(
            df, dangling_ids, fk, "left", spread_by=table.id, keys_like=stored_df
        )

    dangling_flags = [f"{fk}_dangles" for fk in names(table.links)]
    orphan_conditions = [
        f"{fk.name} IS NULL OR {fk.name}_dangles" for fk in table.links if fk.required
    ]
    action = (
        when(expr(" OR ".join(orphan_conditions) or "false"), "set_aside")
        .when(expr(" OR ".join(dangling_flags)), "cleared")
        .otherwise("kept")
    )
    return df.fillna(False, dangling_flags).withColumn("action", action)


def _find_duplicates(source: Tables, table: Table) -> DataFrame:
    """Return the duplicate ids to remove, each with the `kept_id` that replaces it."""
    members = source.read(table, table.id, *table.key)
    duplicate_keys = (
        members.groupBy(*table.key)
        .agg(F.min(table.id).alias("kept_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup(members, duplicate_keys, table.key, null_safe=True)
    return materialize(
        duplicates.filter(f"{table.id} <> kept_id").select(table.id, "kept_id")
    )


def _apply_repairs(
    source: Tables, table: Table, duplicates: dict[Table, DataFrame]
) -> DataFrame:
    stored_df = source.read(table)
    df = (
        stored_df.join(duplicates[table], table.id, "anti")
        if table in duplicates
        else stored_df
    )
    for fk in table.links:
        if fk.parent in duplicates:
            id_mapping = duplicates[fk.parent]
            df = lookup(
                df, id_mapping, fk.name, "left", spread_by=table.id, keys_like=stored_df
            )
            df = df.withColumn(fk.name, coalesce("kept_id", fk.name)).drop("kept_id")
    return df


def _summarize_id_remaps(
    source: Tables, table: Table, duplicates: DataFrame
) -> DataFrame:
    reference_counts = source.read(_CHILD_OF[table]).groupBy(table.id).count()
    return duplicates.join(reference_counts, table.id, "left").select(
        lit(source.stored_name(table)).alias("table_name"),
        col(table.id).alias("removed_id"),
        "kept_id",
        coalesce("count", lit(0)).alias("references_moved"),
    )
