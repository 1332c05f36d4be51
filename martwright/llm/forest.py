"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as one sorted table.

Each tree is a trie in which a set's path is a sequence of MinHash values. Two sets with Jaccard
similarity s share a prefix of length d with probability s^d. The sorted paths represent the trie
implicitly: sets under a node are adjacent rows, and range partitioning distributes even a skewed
node across partitions.

The search starts with full paths and shortens the matched prefixes, one tree at a time, until it
reaches the target recall for pairs at the threshold. Trees in which a shorter prefix would create
a very large bucket, for example because of boilerplate, are shortened last.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    lit,
    sequence,
    substr,
    substring,
    xxhash64,
)

from martwright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    odd_multipliers,
    lengths_to_offsets,
)
from martwright.llm.runtime import map_batches
from martwright.sources.scratch import materialize

# A path is encoded as a one-byte tree id followed by two bytes per step.
_PATH_STEP_DTYPE = np.dtype(">u2")
# Smaller increases in pair count are ignored, so a single pair cannot decide which tree to shorten.
_LARGE_BUCKET_SIZE = 100_000


@dataclass(frozen=True)
class LSHForest:
    """LSH forest configuration: the number of trees and the range of prefix depths to match."""

    trees: int = 32
    max_depth: int = 8
    min_depth: int = 4

    def __post_init__(self):
        if not (1 <= self.trees <= 256 and 1 <= self.min_depth <= self.max_depth):
            raise ValueError(
                "a forest has 1 to 256 trees, and 1 <= min_depth <= max_depth"
            )

    def paths(self, hashes: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
        """Return one MinHash path per tree for each set of hashes. Empty sets have no paths."""
        starts = lengths_to_offsets(set_sizes[set_sizes > 0])[:-1]
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        minhashes = np.empty((self.trees * self.max_depth, len(starts)), np.uint32)
        for minhash, multiplier in zip(
            minhashes, odd_multipliers(len(minhashes)).astype(np.uint32)
        ):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts, out=minhash
            )

        step_bytes = (
            minhashes.T.astype(_PATH_STEP_DTYPE, order="C")
            .reshape(-1, self.max_depth)
            .view(np.uint8)
        )
        tree_ids = np.tile(np.arange(self.trees).astype(np.uint8), len(starts))
        paths = np.column_stack([tree_ids, step_bytes])
        binary_paths = to_binary_array(
            paths.ravel(), np.arange(len(paths) + 1) * paths.shape[1]
        )
        return to_list_array(
            binary_paths, lengths_to_offsets((set_sizes > 0) * self.trees)
        )

    def buckets(
        self, signatures: DataFrame, threshold: float, recall: float
    ) -> DataFrame:
        """Bucket (item, paths) rows by shared path prefix and return (bucket, item)."""
        paths_df = signatures.select(explode("paths").alias("path"), "item")
        sorted_paths_df = paths_df.repartitionByRange(
            "path", "item"
        ).sortWithinPartitions("path")
        candidates_df = materialize(
            map_batches(sorted_paths_df, self._accompanied, "path binary, item bigint")
        )

        tree_id = conv(F.hex(substring("path", 1, 1)), 16, 10).cast("int")
        depths = explode(sequence(lit(self.min_depth), lit(self.max_depth)))
        pair_counts_df = (
            candidates_df.select("path", tree_id.alias("tree"))
            .withColumn("depth", depths)
            .groupBy("tree", "depth", _prefix_hash(col("depth")))
            .count()
            .groupBy("tree", "depth")
            .agg(F.sum(col("count") / 2 * (col("count") - 1)))
        )
        prefix_lengths = self.shorten(
            {(t, d): n for t, d, n in pair_counts_df.collect()}, threshold, recall
        )
        return candidates_df.select(
            _prefix_hash(lit(prefix_lengths)[tree_id]).alias("bucket"), "item"
        )

    def shorten(
        self,
        pair_counts: Mapping[tuple[int, int], float],
        threshold: float,
        recall: float,
    ) -> list[int]:
        """Choose each tree's prefix length, given candidate pair counts keyed by (tree, depth)."""
        depths = [self.max_depth] * self.trees

        def get_shortening_cost(tree_id: int) -> tuple[int, int]:
            added_pairs = pair_counts.get(
                (tree_id, depths[tree_id] - 1), 0
            ) - pair_counts.get((tree_id, depths[tree_id]), 0)
            return int(added_pairs // _LARGE_BUCKET_SIZE).bit_length(), -depths[tree_id]

        while 1 - math.prod(1 - threshold**depth for depth in depths) < recall:
            eligible_trees = [
                tree_id
                for tree_id, depth in enumerate(depths)
                if depth > self.min_depth
            ]
            if not eligible_trees:
                raise ValueError("this recall needs more trees or a lower min_depth")
            depths[min(eligible_trees, key=get_shortening_cost)] -= 1
        return depths

    def _accompanied(self, batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        """Drop paths whose prefix is unique even at `min_depth`. The batch must be sorted.

        The first and last rows are always kept, since they may match rows in adjacent batches.
        """
        paths = to_byte_buffer(batch["path"])[0].reshape(len(batch), -1)
        prefixes = paths[:, : 1 + _PATH_STEP_DTYPE.itemsize * self.min_depth]
        matches_previous = np.ones(len(batch) + 1, bool)
        matches_previous[1:-1] = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        yield batch.filter(matches_previous[1:] | matches_previous[:-1]).columns


def _prefix_hash(depth: Column) -> Column:
    return xxhash64(substr("path", lit(1), 1 + _PATH_STEP_DTYPE.itemsize * depth))
