"""Encode string columns as compact, collision-free integer codes without a join.

A value's code is the hash slot of its 64-bit digest. Values that collide on a slot get distinct
codes from a collision table. The slot count grows with the column's cardinality, which keeps that
table small enough to send to every task regardless of input size. If two strings have the same
digest, it appears twice in the table, and the column is rehashed with a new salt.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from martwright.operators.frames import cells
from martwright.sources.scratch import materialize, short_lived_scratch

# Target collision table size. Columns with fewer distinct values are simply dictionary-encoded.
_LISTED = 2**14
_MAX_SLOTS = 2**55


@dataclass(frozen=True)
class ColumnEncoding:
    """Maps a column's digests, computed with `salt`, to codes of `bits` bits. Blanks map to 0."""

    bits: int
    salt: int
    encode: Callable[[np.ndarray], np.ndarray]


def digest(column: str, salt: int = 0) -> Column:
    """Return a 64-bit hash of the full string, or 0 if it is null or empty.

    Salted values are hashed with SHA-256 first, so that no two strings collide under every salt.
    """
    hash_input = f"sha2('{salt}:' || `{column}`, 256)" if salt else f"`{column}`"
    return expr(f"if(`{column}` <> '', xxhash64({hash_input}), 0)")


def codings_of(
    rows: DataFrame, columns: Sequence[str], salt: int = 0
) -> dict[str, ColumnEncoding]:
    """Build an encoding for each column that is collision-free over its values in `rows`."""
    distinct_values = (
        cells(rows, columns)
        .where("value <> ''")
        .select("column_no", "value")
        .distinct()
    )
    with short_lived_scratch():
        hashed = materialize(
            distinct_values.select("column_no", digest("value", salt).alias("digest"))
        )
        cardinalities = dict(hashed.groupBy("column_no").count().collect())
        slot_counts = [
            _slots_for(cardinalities.get(index, 0)) for index in range(len(columns))
        ]
        slot = pmod("digest", lit(slot_counts)[F.col("column_no")])
        slot_size = count("*").over(Window.partitionBy("column_no", slot))
        collisions = hashed.withColumn("sharing", slot_size).where(
            "sharing > 1 OR digest = 0"
        )
        column_no, digests = (
            col.to_numpy() for col in collisions.drop("sharing").toArrow().columns
        )
    codings = {}
    for index, column in enumerate(columns):
        collision_table = pd.Index(np.sort(digests[column_no == index]))
        if collision_table.is_unique and 0 not in collision_table:
            codings[column] = _make_encoding(slot_counts[index], collision_table, salt)
        else:
            codings |= codings_of(rows, [column], salt + 1)
    return codings


def _slots_for(values: int) -> int:
    return min(values**2 // _LISTED, _MAX_SLOTS) if values > _LISTED else 1


def _make_encoding(
    num_slots: int, collision_table: pd.Index, salt: int
) -> ColumnEncoding:
    max_code = num_slots + len(collision_table)

    def encode(digests: np.ndarray) -> np.ndarray:
        indices = collision_table.get_indexer(digests)
        codes = np.where(indices < 0, digests % num_slots, num_slots + indices)
        return np.where(digests == 0, 0, codes + 1).astype(np.min_scalar_type(max_code))

    return ColumnEncoding(max_code.bit_length(), salt, encode)
