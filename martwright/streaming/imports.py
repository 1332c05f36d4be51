"""Stream incoming CSV files into staging. Malformed files are logged without failing the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.imports import (
    create_staging,
    import_all,
    import_status,
    next_file_no,
)
from martwright.sources.csv_files import from_paths, from_texts
from martwright.sources.extract import Extract
from martwright.sources.warehouse import Transaction, Warehouse
from martwright.streaming.backfill import BATCHES, backfill
from martwright.streaming.sink import start_stream

_FILES_PER_BATCH = 10_000


def stream_import_files(
    spark: SparkSession, folder: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Stream the extract's files into staging and return each one's status and staged row count."""
    files_df = Extract(spark, folder).delivered_files()
    snapshot = backfill(stage_deliveries, files_df, "file_no", out, batches)
    return import_status(snapshot).drop("file_name")


def stage_deliveries(
    texts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage a stream of (file_no, file_name, csv_text) rows, each exactly once."""

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        import_all(txn, from_texts(batch_df))

    with warehouse.change() as txn:
        create_staging(txn)
    return start_stream(texts, warehouse, "deliveries", stage_batch, every)


def watch_folder(
    landing_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage each new file in the landing directory exactly once, oldest first.

    Producers should move files in only once they are fully written. The stream carries only paths,
    a bounded number per batch, so that a large file can still be read by many tasks.
    """
    spark = warehouse.spark

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        paths = [path for _, path in sorted(batch_df.collect())]
        import_all(txn, from_paths(spark, paths, next_file_no(txn)))

    paths_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(landing_dir, maxFilesPerTrigger=_FILES_PER_BATCH)
        .select("modificationTime", "path")
    )
    with warehouse.change() as txn:
        create_staging(txn)
    return start_stream(paths_df, warehouse, "landing", stage_batch, every)
