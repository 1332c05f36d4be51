"""Count the rows that match their key's most frequent value, for many keys and columns at once.

Unpivoting every key against every column would shuffle hundreds of rows per record. Instead, each
value is encoded as a small integer, and keys are hashed into buckets that fit in a task's memory.
Each bucket is shuffled as compressed blocks that store each value once per key, then aggregated
with vectorized operations. Hot keys are salted across several buckets, which emit partial counts
for Spark to sum.

The UDFs are closures, so executors do not need this package installed.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.operators.blocks import make_block_codec
from martwright.operators.codes import ColumnEncoding, codings_of, digest
from martwright.operators.lookup import HotKeys, salt_count

Batches = Iterator[pa.RecordBatch]
# An encoded field: (input column index, whether it is approximate, bit width).
Field = tuple[int, bool, int]
# A key's block layout: (fields, key field indices, field index by compared column number).
Layout = tuple[list[Field], list[int], dict[int, int]]

# Approximate number of cells a task holds in memory. Sorting needs a few extra cells per row.
_HELD_CELLS = 2**24
_WORKING_CELLS = 16
# Bytes of codes a task buffers before flushing, so that rows with the same key share a block.
_GATHERED_BYTES = 2**27
_BUCKETS_PER_TASK = 4
_SAMPLE_FRACTION = 0.01
_APPROX_BITS = 2
_KEY = ["key_no", "key"]
_BUCKET = ["key_no", "bucket"]
_BLOCK_SCHEMA = pa.schema(
    {
        "key_no": pa.int32(),
        "bucket": pa.int32(),
        "rows": pa.int64(),
        "marks": pa.binary(),
        "steps": pa.binary(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {
        "key_no": pa.int32(),
        "column_no": pa.int32(),
        "key": pa.list_(pa.int64()),
        "part": pa.int32(),
        "values": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
        "keys_compared": pa.int64(),
        "rows_compared": pa.int64(),
    }
)


def majority_agreement(
    rows: DataFrame,
    row_id: str,
    keys: Sequence[str | tuple[str, ...]],
    columns: Sequence[str],
    *,
    only: Sequence[Collection[str]] | None = None,
    rough: bool = False,
    codings: Mapping[str, ColumnEncoding] | None = None,
) -> DataFrame:
    """Return (key_no, column_no, keys_compared, rows_compared, rows_agreeing) per key-column pair.

    Keys and columns hold strings, and are numbered by their index in `keys` and `columns`. A row
    is compared if both are non-blank, and agrees if its value is the most frequent one for its
    key. `keys_compared` counts the distinct keys compared. Pairs with no such rows are omitted.

    A composite key is blank if its first column is; in its other columns, blank is a regular
    value. Keys and values are matched exactly on the full string.

    Args:
        only: for each key, the subset of `columns` to compare it with. Defaults to all.
        rough: reduce each value to two bits, which shuffles far less data. `rows_agreeing` is then
            an upper bound, while the other counts stay exact.
        codings: precomputed `codings_of` result for the key columns and compared columns.
    """

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    keys = [(key,) if isinstance(key, str) else key for key in keys]
    only = [columns] * len(keys) if only is None else only
    used_columns = list(dict.fromkeys(chain(*only, *keys)))
    all_codings = codings_of(rows, used_columns) if codings is None else codings
    codings = {name: all_codings[name] for name in used_columns}
    layouts = [
        _build_layout(codings, key, columns, subset, rough)
        for key, subset in zip(keys, only)
    ]

    row_count = rows.count()
    bucket_size = max(
        _HELD_CELLS // (len(used_columns) + len(keys) + _WORKING_CELLS), 1
    )
    min_buckets = (
        _BUCKETS_PER_TASK
        * rows.sparkSession.sparkContext.defaultParallelism
        / len(keys)
    )
    num_buckets = math.ceil(max(row_count / bucket_size, min_buckets))
    hashes = [xxhash64(*map(digest, key)) for key in keys]
    hot_keys = (
        _sample_hot_keys(rows, hashes, bucket_size)
        if row_count >= 2 * bucket_size
        else [{}] * len(keys)
    )
    buckets = [
        _assign_bucket(key_hash, row_id, hot, num_buckets)
        for key_hash, hot in zip(hashes, hot_keys)
    ]
    digests = [digest(name, coding.salt) for name, coding in codings.items()]
    inputs = [col.alias(f"input_{n}") for n, col in enumerate([*digests, *buckets])]
    return (
        rows.select(*inputs)
        .mapInArrow(
            _make_block_encoder(codings, layouts), from_arrow_schema(_BLOCK_SCHEMA)
        )
        .repartition(math.ceil(len(keys) * num_buckets / _BUCKETS_PER_TASK), *_BUCKET)
        .groupBy(*_BUCKET)
        .applyInArrow(
            _make_bucket_counter(layouts, num_buckets),
            from_arrow_schema(_COUNTS_SCHEMA),
        )
        .repartition(*_KEY, "column_no", "part")
        .select(
            "*", inline(arrays_zip("values", "counts")).alias("value", "rows_agreeing")
        )
        .withColumn("rows_compared", coalesce("rows_compared", "rows_agreeing"))
        .groupBy(*_KEY, "column_no", "part", "value")
        .agg(
            sum_column("keys_compared"),
            sum_column("rows_compared"),
            sum_column("rows_agreeing"),
        )
        .groupBy(*_KEY, "column_no")
        .agg(
            coalesce(F.sum("keys_compared"), lit(1)).alias("keys_compared"),
            sum_column("rows_compared"),
            F.max("rows_agreeing").alias("rows_agreeing"),
        )
        .groupBy("key_no", "column_no")
        .agg(
            sum_column("keys_compared"),
            sum_column("rows_compared"),
            sum_column("rows_agreeing"),
        )
    )


def _build_layout(
    codings: Mapping[str, ColumnEncoding],
    key: Sequence[str],
    columns: Sequence[str],
    subset: Collection[str],
    rough: bool,
) -> Layout:
    key_fields = [(name, False) for name in key]
    value_fields = {
        column_no: (name, rough)
        for column_no, name in enumerate(columns)
        if name in subset
    }
    bits = {
        (name, is_approx): _APPROX_BITS if is_approx else codings[name].bits
        for name, is_approx in [*value_fields.values(), *key_fields]
    }
    order = sorted(bits, key=bits.get, reverse=True)
    input_columns = list(codings)
    fields = [
        (input_columns.index(name), is_approx, bits[name, is_approx])
        for name, is_approx in order
    ]
    return (
        fields,
        list(map(order.index, key_fields)),
        {n: order.index(field) for n, field in value_fields.items()},
    )


def _sample_hot_keys(
    rows: DataFrame, hashes: Sequence[Column], bucket_size: int
) -> list[HotKeys]:
    """Find keys that would fill several buckets. Sampling is safe: it only affects partitioning."""
    salt_counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(posexplode(array(*hashes)).alias(*_KEY))
        .groupBy(*_KEY)
        .agg(floor(count("*") / _SAMPLE_FRACTION / bucket_size).alias("pieces"))
    )
    hot_keys: list[HotKeys] = [{} for _ in hashes]
    for key_no, key_hash, num_salts in salt_counts.where("pieces > 1").collect():
        hot_keys[key_no].setdefault(num_salts, []).append(key_hash)
    return hot_keys


def _assign_bucket(
    key_hash: Column, row_id: str, hot: HotKeys, num_buckets: int
) -> Column:
    """Return the row's bucket ID. Hot keys are salted into separate buckets with negative IDs."""
    bucket = pmod(key_hash, lit(num_buckets))
    if hot:
        num_salts = salt_count(key_hash, hot)
        salted_hash = xxhash64(key_hash, pmod(xxhash64(row_id), num_salts))
        bucket = when(num_salts > 1, -1 - pmod(salted_hash, lit(2**31))).otherwise(
            bucket
        )
    return bucket.cast("int")


def _make_dense_ranker() -> Callable[..., np.ndarray]:
    """Return a function that computes zero-based dense ranks over one or more code arrays."""

    def dense_rank(codes, *other_codes) -> np.ndarray:
        if other_codes:
            codes = dense_rank(codes) * len(codes) + dense_rank(*other_codes)
        return np.unique(codes, return_inverse=True)[1]

    return dense_rank


def _make_block_encoder(
    codings: Mapping[str, ColumnEncoding], layouts: Sequence[Layout]
) -> Callable[[Batches], Batches]:
    """Return a UDF that encodes rows (digests, then one bucket ID per key) into blocks."""
    encoders = [
        *(coding.encode for coding in codings.values()),
        *[np.asarray] * len(layouts),
    ]
    codecs = [make_block_codec([bits for *_, bits in fields]) for fields, *_ in layouts]
    packers = [(codec.pack, codec.most_rows) for codec in codecs]
    dense_rank = _make_dense_ranker()

    def encode_batches(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            encoded = [
                encode(col.to_numpy()) for encode, col in zip(encoders, batch.columns)
            ]
            buffer.append(np.rec.fromarrays(encoded))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _GATHERED_BYTES:
                yield from flush(buffer)
                buffered_bytes = 0
        if buffered_bytes:
            yield from flush(buffer)

    def flush(buffer) -> Batches:
        records = np.concatenate(buffer)
        buffer.clear()
        for key_no, bucket_field in enumerate(records.dtype.names[-len(layouts) :]):
            (fields, key_indices, _), (pack, max_rows) = (
                layouts[key_no],
                packers[key_no],
            )
            key = [read_field(records, fields[index]) for index in key_indices]
            key_ids = rank_by_frequency(dense_rank(*key))
            order = np.argsort(records[bucket_field].astype(np.int64) << 32 | key_ids)
            order = order[key[0][order] > 0]
            buckets, starts = np.unique(records[bucket_field][order], return_index=True)
            for bucket, (start, end) in zip(buckets, pairwise([*starts, len(order)])):
                num_blocks = math.ceil((end - start) / max_rows)
                for indices in np.array_split(order[start:end], num_blocks):
                    block = records.take(indices)
                    packed = pack(
                        np.stack([read_field(block, field) for field in fields]),
                        key_ids[indices],
                    )
                    row = key_no, bucket, len(indices), *packed
                    yield pa.record_batch(
                        [[value] for value in row], schema=_BLOCK_SCHEMA
                    )

    def read_field(records, field) -> np.ndarray:
        input_index, is_approx, bits = field
        codes = records[records.dtype.names[input_index]]
        return np.where(codes > 0, codes % (2**bits - 1) + 1, 0) if is_approx else codes

    def rank_by_frequency(key_ids) -> np.ndarray:
        """Rank keys by ascending row count, so similar deltas are adjacent and compress better."""
        return np.argsort(np.argsort(np.bincount(key_ids), kind="stable"))[key_ids]

    return encode_batches


def _make_bucket_counter(
    layouts: Sequence[Layout], num_parts: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a UDF that computes the counts for one bucket.

    For a salted hot key, it emits partial counts per value, partitioned into `num_parts` so that
    no single task has to sum them all. All other keys are fully aggregated into one row per
    column, with a null key.
    """
    unpackers = [
        make_block_codec([bits for *_, bits in fields]).unpack for fields, *_ in layouts
    ]
    dense_rank = _make_dense_ranker()

    def count_bucket(blocks: pa.Table) -> pa.Table:
        key_no, bucket = (blocks[name][0].as_py() for name in _BUCKET)
        _, key_indices, value_indices = layouts[key_no]
        read_field = make_field_reader(blocks, unpackers[key_no])
        key = [read_field(index) for index in key_indices]
        key_ids = dense_rank(*key)
        results = []
        for column_no, index in value_indices.items():
            codes = read_field(index)
            count_rows = (
                aggregate_partial(key, key_ids, codes)
                if bucket < 0
                else aggregate_full(key_ids, codes)
            )
            results += [
                {"key_no": key_no, "column_no": column_no, **row} for row in count_rows
            ]
        return pa.Table.from_pylist(results, _COUNTS_SCHEMA)

    def make_field_reader(blocks, unpack) -> Callable:
        packed = zip(blocks["rows"], blocks["marks"], blocks["steps"])
        unpacked = [unpack(*(scalar.as_py() for scalar in block)) for block in packed]
        return lambda index: np.concatenate(
            [codes[index] for codes in unpacked]
        ).astype(np.int64)

    def aggregate_full(key_ids, codes) -> Iterator[dict]:
        is_non_blank = codes > 0
        if not is_non_blank.any():
            return
        if int(codes.max()) * len(key_ids) >= 2**62:
            codes = dense_rank(codes)
        bits = int(codes.max()).bit_length()
        pairs, counts = np.unique(
            (key_ids << bits | codes)[is_non_blank], return_counts=True
        )
        key_starts = np.flatnonzero(np.diff(pairs >> bits, prepend=-1))
        yield {
            "values": [0],
            "counts": [np.maximum.reduceat(counts, key_starts).sum()],
            "keys_compared": len(key_starts),
            "rows_compared": counts.sum(),
        }

    def aggregate_partial(key, key_ids, codes) -> Iterator[dict]:
        for key_id in range(key_ids.max() + 1):
            key_mask = key_ids == key_id
            key_codes = [col[key_mask.argmax()] for col in key]
            values, counts = np.unique(
                codes[key_mask & (codes > 0)], return_counts=True
            )
            order = np.argsort(values % num_parts, kind="stable")
            parts, starts = np.unique(values[order] % num_parts, return_index=True)
            for part, indices in zip(parts, np.split(order, starts[1:])):
                value_counts = {"values": values[indices], "counts": counts[indices]}
                yield {"key": key_codes, "part": part, **value_counts}

    return count_bucket
