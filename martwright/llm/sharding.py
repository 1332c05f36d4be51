"""Shard rows by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise
from its key whose shard is not full. No shard exceeds its capacity regardless of key skew, and
adding a shard moves little more than that shard's share of the rows.

All rows in the arc between two nodes follow the same probe sequence. Assignments are therefore
planned from per-arc row counts alone, and each row then looks up its shard and slot by its rank on
the ring.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.runtime import apply_arrow_udf, stored, to_struct_array
from martwright.operators.lookup import lookup
from martwright.operators.ordering import number_rows
from martwright.sources.scratch import materialize


class HashRing:
    """Virtual nodes in clockwise order. Arc `n` is the hash range that ends at node `n`."""

    def __init__(self, shards: int, virtual_nodes: int):
        node_names = (
            f"{shard}/{node}"
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        points = np.fromiter(map(xxhash.xxh64_intdigest, node_names), np.uint64).view(
            np.int64
        )
        ring_order = np.argsort(points, kind="stable")
        self.points = points[ring_order]
        self.shards = ring_order // virtual_nodes

    def arcs(self, hashes: pa.Array) -> pa.Array:
        return pa.array(self.points.searchsorted(hashes.to_numpy()) % len(self.points))

    def fill(self, counts: np.ndarray, capacities: Sequence[int]) -> np.ndarray:
        """Allocate `counts[wave, arc]` rows, ranked by wave and then by arc, to shards.

        Waves are allocated in order. Within a wave, every arc tries its own node before any
        overflow moves to the next node. Returns runs of rows as (first rank, shard, first slot).
        """
        ends = lengths_to_offsets(counts.ravel())[1:].reshape(counts.shape)
        loads, runs = [0] * len(capacities), []
        for wave_counts, wave_ends in zip(counts.tolist(), ends.tolist()):
            pending = [
                (arc, remaining, wave_ends[arc])
                for arc, remaining in enumerate(wave_counts)
                if remaining
            ]
            while pending:
                overflow = []
                for node, remaining, end in pending:
                    shard = self.shards[node]
                    allocated = min(remaining, capacities[shard] - loads[shard])
                    if allocated:
                        runs.append((end - remaining, shard, loads[shard]))
                        loads[shard] += allocated
                    if allocated < remaining:
                        overflow.append(
                            ((node + 1) % len(self.points), remaining - allocated, end)
                        )
                pending = overflow
        return np.array(sorted(runs), np.int64).reshape(-1, 3)


def shard_capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Return each shard's maximum row count, dividing `rows * (1 + slack)` evenly."""
    base_capacity, remainder = divmod(rows + math.ceil(rows * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


@stored
def assign_shards(
    rows: DataFrame,
    shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Return `rows` with a zero-based `shard` and a zero-based `slot` within that shard.

    Rows that share a key are assigned first, while all shards have capacity, so they are co-located
    unless they overflow a shard. Null is treated as a regular key. Rows with the same key are
    ordered by a content hash, and duplicate rows get distinct slots. Empty input produces an empty
    result. Existing `shard` or `slot` columns are replaced.

    Args:
        key: the column hashed onto the ring. Use a text digest to keep duplicates in one shard.
        slack: the fraction by which a shard may exceed the mean row count. At 0, row counts differ
            by at most one. More slack means fewer reassignments when rows or shards are added.
        virtual_nodes: nodes per shard. Planning memory is proportional to the total node count.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = HashRing(shards, virtual_nodes)
    hashed_df = materialize(
        rows.select(struct("*").alias("row"), xxhash64(key).alias("point"))
    )
    duplicate_keys_df = hashed_df.groupBy("point").count().filter("count > 1")
    ring_df = lookup(hashed_df, duplicate_keys_df, "point", "left").select(
        "row",
        "point",
        isnull("count").cast("int").alias("wave"),
        apply_arrow_udf(ring.arcs, "int", "point").alias("arc"),
    )
    ranked_df = number_rows(ring_df, ["wave", "arc", "point", xxhash64("row")], "rank")

    arc_counts = ranked_df.groupBy("wave", "arc").count().toArrow()
    counts = np.zeros((2, len(ring.points)), np.int64)
    counts[arc_counts["wave"].to_numpy(), arc_counts["arc"].to_numpy()] = arc_counts[
        "count"
    ].to_numpy()
    runs = ring.fill(counts, shard_capacities(int(counts.sum()), shards, slack))

    def lookup_assignments(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        first_rank, shard, first_slot = runs[
            runs[:, 0].searchsorted(rank, "right") - 1
        ].T
        return to_struct_array(shard=shard, slot=first_slot + rank - first_rank)

    assignment = apply_arrow_udf(
        lookup_assignments, "shard int, slot bigint", col("rank") - 1
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns
    ]
    return ranked_df.select("row", assignment.alias("place")).select(
        *passthrough_cols, "place.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard. `path` must not exist.

    A large shard is written by multiple tasks. Reading its files in name order gives its rows in
    slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
