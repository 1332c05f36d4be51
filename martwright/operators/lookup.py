"""Many-to-one joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.operators.sizing import (
    broadcast_threshold,
    is_broadcastable,
    shuffle_partitions,
)
from martwright.sources.scratch import materialize

# Maps a salt count to the hashes of the keys that need that many salts.
HotKeys = dict[int, list[int]]

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 4
# Salted keys are hash-partitioned, so each must cover few rows for partitions to fill evenly.
_SALTS_PER_HALF_PARTITION = 16
_SALT_COLUMN = "_piece"
# Size of a row of two bigints in a broadcast table.
_BYTES_PER_WORD = 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    spread_by: str | None = None,
    keys_like: DataFrame | None = None,
    hot: HotKeys | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join `rows` to a `table` with at most one row per key, without duplicating the key columns.

    If either side is within the broadcast threshold, this is a plain join. Otherwise hot keys
    are salted: their rows are distributed across many tasks, and only the matching rows of `table`
    are replicated for each salt. The result is the same either way.

    Args:
        how: `inner`, `left`, `semi` or `anti`.
        null_safe: whether to compare join keys with null-safe equality.
        spread_by: the column to derive the salt from, which should vary within a key. Defaults to
            all columns. The salt is hashed rather than random, so task retries are deterministic.
        keys_like: a DataFrame with a similar key distribution to `rows` that is cheaper to scan,
            such as the input to a chain of lookups.
        hot: precomputed hot keys of `rows`.
        broadcast: if False, shuffle both sides regardless of estimated size. Estimates are far too
            low for exploded rows, and for narrow tables that compress well.
    """
    key = [on] if isinstance(on, str) else list(on)
    keys_like = rows if keys_like is None else keys_like
    if hot is None:
        can_broadcast = broadcast and (
            is_broadcastable(table) or is_broadcastable(keys_like)
        )
        hot = {} if can_broadcast else find_hot_keys(keys_like, key)
    if not broadcast:
        table = table.hint("merge")
    if not hot:
        return _join(rows, table, key, how, null_safe)

    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    num_salts = salt_count(key_hash, hot)
    row_hash = xxhash64(*([spread_by] if spread_by else rows.columns))
    salted = rows.withColumn(_SALT_COLUMN, pmod(row_hash, num_salts).cast("int"))
    replicated = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return _join(salted, replicated, [*key, _SALT_COLUMN], how, null_safe).drop(
        _SALT_COLUMN
    )


def anti_join(rows: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `rows` (one per key) whose key is not in `existing`, using null-safe equality."""
    existing_keys = existing.select(*key)
    return _join(
        rows,
        existing_keys if is_broadcastable(existing_keys) else existing_keys.distinct(),
        key,
        "anti",
        null_safe=True,
    )


def prefilter_by_keys(existing: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the `existing` rows that match `keys`, using null-safe equality.

    Unmatched rows are dropped only if `existing` is large and `keys` is small. A small batch can
    then be joined to a large table by scanning that table instead of shuffling it.
    """
    if is_broadcastable(existing) or not is_broadcastable(keys):
        return existing
    return materialize(_join(existing, keys, keys.columns, "semi", null_safe=True))


def bloom_filter_rows(
    rows: DataFrame, filter_values: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the `rows` whose `column` is in `filter_values`, without shuffling them.

    Each value sets two bits in a Bloom filter sized to fit the broadcast threshold. A row passes
    if both its bits are set, so the false positive rate grows with the number of values.
    """
    num_words = broadcast_threshold(rows) // _BYTES_PER_WORD
    if not num_words or is_broadcastable(rows):
        return rows
    hash_sql = f"xxhash64(`{column}`)"
    word_index = expr(f"pmod({hash_sql} >> 12, {num_words})")
    mask = expr(f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >> 6) & 63))")
    bloom_filter = materialize(
        filter_values.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find the keys with too many rows for one task.

    A key is hot if it would fill over half of an average shuffle partition, so there are fewer hot
    keys than twice the partition count. Sampling is safe, since it only affects partitioning.
    """
    return hot_keys_of_each(rows, [key])[0]


def hot_keys_of_each(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Return the `find_hot_keys` result for each of `keys`, in a single pass over `rows`."""
    if not keys:
        return []
    half_partitions = 2 * shuffle_partitions(rows)
    hashes = array(*(array(lit(n), xxhash64(*key)) for n, key in enumerate(keys)))
    sampled = rows.select(hashes.alias("hashes")).sample(_SAMPLE_FRACTION, seed=0)
    counts_with_total = (
        sampled.select(explode("hashes").alias("hash")).rollup("hash").count()
    )
    sorted_counts = counts_with_total.orderBy(desc("count"), asc_nulls_first("hash"))
    top_counts = sorted_counts.take(len(keys) * half_partitions + 1)

    hot: list[HotKeys] = [{} for _ in keys]
    for (n, key_hash), count in top_counts[1:]:
        halves_filled = count * half_partitions * len(keys) // top_counts[0]["count"]
        if halves_filled and count >= _MIN_SAMPLED_ROWS:
            hot[n].setdefault(
                _SALTS_PER_HALF_PARTITION << halves_filled.bit_length(), []
            ).append(key_hash)
    return hot


def salt_count(key_hash: Column, hot: HotKeys) -> Column:
    """Return the number of salts for the row's key, or 1 if it is not a hot key."""
    cases = [
        when(key_hash.isin(hashes), num_salts) for num_salts, hashes in hot.items()
    ]
    return coalesce(*cases, lit(1))


def _join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {name: f"_their_{name}" for name in key}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{left}` {operator} `{right}`" for left, right in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())
