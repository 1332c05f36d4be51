"""Spark execution helpers: Arrow UDFs over bounded chunks, and multi-step jobs with cleanup."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, wraps
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from martwright.llm.arrays import slice_by_size
from martwright.sources.filesystem import Location
from martwright.sources.scratch import materialize_with_cleanup, create_scratch_folder

# Intermediate arrays are tens of times larger than the input text and should fit in CPU cache.
CHUNK_BYTES = 2**19
_ROW_OVERHEAD = 64
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of `texts` of about `size` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD, size
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func(texts, *extra_columns)` in chunks, producing a column of `return_type`.

    Null texts are passed to `func` as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = make_valid_utf8(coalesce(text, lit("")))

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = text_chunks(arrays[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return apply_arrow_udf(apply_in_chunks, return_type, text, *extra_columns)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, producing a column of `return_type`."""
    _ship_package(SparkSession.active().sparkContext)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def vectorized(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays).cast(arrow_type)
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(vectorized, return_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch of `df`. It must yield columns matching `schema`."""
    _ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                if len(columns[0]):
                    yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                        arrow_schema
                    )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to eagerly materialise its result as a scratch table.

    Only the result stays on disk. Intermediate scratch tables are deleted when the step finishes,
    and shuffle files when their job finishes, rather than at a later garbage collection. Two
    session settings are overridden while the step runs, to enable shuffle cleanup and keep Arrow
    batches small.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        original_settings = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
        _apply_settings(spark, _STEP_SETTINGS)
        try:
            return materialize_with_cleanup(spark, lambda: step(rows, *args, **kwargs))
        finally:
            _apply_settings(spark, original_settings)

    return wrapper


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute this package to current and future executors, so they need not install it.

    Replacement executors fetch the archive again, so its folder must not be cleaned up early.
    """
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{create_scratch_folder(spark, lasting=True)}/martwright-source.zip"
    Location(spark, path).write_bytes(archive.getvalue())
    context.addPyFile(path)
