"""Candidate pair generation for signature-based similarity joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, pmod, xxhash64

from martwright.operators.lookup import lookup
from martwright.operators.sizing import shuffle_partitions
from martwright.sources.scratch import materialize

TILE_SIZE = 256


def candidate_pairs(
    signatures: DataFrame, signature_columns: Sequence[str]
) -> DataFrame:
    """Return (item_a, item_b), with item_a < item_b, once for each signature the two share.

    `signatures` holds distinct rows of `item` and the signature columns. Callers should choose
    signatures that non-matching items rarely share. Large groups are split into tiles of about
    `TILE_SIZE` items, and each pair of tiles gets its own join key. This produces every pair
    without one task having to hold a whole group.
    """
    tile_counts = (
        signatures.groupBy(*signature_columns)
        .count()
        .filter("count > 1")
        .select(*signature_columns, ceil(col("count") / TILE_SIZE).alias("tiles"))
    )
    tiled = materialize(lookup(signatures, tile_counts, signature_columns))
    tiled = tiled.withColumn("tile", pmod(xxhash64("item"), col("tiles")))
    left = tiled.selectExpr(
        *signature_columns,
        "item AS one",
        "tile AS a",
        "explode(sequence(tile, tiles - 1)) AS b"
    )
    right = tiled.selectExpr(
        *signature_columns,
        "item AS other",
        "explode(sequence(0, tile)) AS a",
        "tile AS b"
    )
    # Repartition explicitly: Spark sizes tasks by input, but this join's output can be far larger.
    join_keys = [*signature_columns, "a", "b"]
    left = left.repartition(shuffle_partitions(signatures), *join_keys)
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("a < b OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
