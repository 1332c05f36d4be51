"""Near-duplicate embedding detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with cosine similarity c have Euclidean distance sqrt(2 - 2c). Each vector is projected
onto random Gaussian directions, and each projection is randomly shifted and quantised. Vectors that
match on all projections of a hash table share a bucket and are then compared exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    exists,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import flatten_lists, mix64, odd_multipliers
from martwright.llm.linking import CELL_BYTES, collapse_copies, cluster_near_duplicates
from martwright.llm.runtime import map_batches, stored
from martwright.llm.tables import deduplicate_by_id
from martwright.sources.scratch import materialize

# Quantisation width, as a multiple of the maximum distance between linked vectors.
_BUCKET_WIDTH = 8
_MIN_RADIUS = 1e-3
# Expected number of unrelated vectors that collide with a given vector, per hash table.
_FALSE_COLLISION_RATE = 0.002
_BATCH_ROWS = 512


@stored
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99999,
    within: str | None = None,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Cluster by `embedding` and return (vec_id, n_links, component_id, kept) for each `vec_id`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    `n_links` is the vector's link count, `component_id` is the minimum id in its connected
    component, and `kept` is true for the vector with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different lengths. Rows with a null id are dropped, and duplicate ids
    keep the greatest row. Other columns are ignored; empty input gives an empty result.

    Args:
        recall: minimum probability of finding a pair exactly at the threshold. Recall is higher
            for more similar pairs, and pairs below the threshold are never linked.
        within: blocking column; two vectors link only if its values are equal and non-null.
        cell_bytes: approximate size of the cells that large buckets are split into. A task
            compares two cells at a time.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    blocking_key = col(within) if within else lit(0)
    embeddings_df = vectors.select(
        "vec_id", col("embedding").cast("array<double>"), blocking_key.alias("label")
    )
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    scope = xxhash64("label", array_size("embedding"))
    digest = concat_ws(
        "/", *(xxhash64(lit(seed), scope, "embedding") for seed in (0, 1))
    )
    members_df = collapse_copies(
        deduplicate_by_id(embeddings_df, "vec_id", "embedding", "label").select(
            col("vec_id").alias("id"),
            when(is_valid, digest).alias("digest"),
            (8 * array_size("embedding")).alias("bytes"),
            struct(scope.alias("scope"), "embedding").alias("content"),
        )
    )

    items_df = members_df.filter("id = item AND digest IS NOT NULL").select(
        "item", "content"
    )
    lsh = StableHashing.tuned(threshold, recall, items_df.count())
    buckets_df = materialize(
        map_batches(items_df, lsh.buckets, "bucket bigint, item bigint")
    )
    clusters_df = cluster_near_duplicates(
        members_df,
        buckets_df,
        items_df,
        partial(_cosine_matches, threshold),
        cell_bytes,
    )
    return clusters_df.withColumnRenamed("id", "vec_id")


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points collide on one quantised Gaussian projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


@dataclass(frozen=True)
class StableHashing:
    tables: int
    projections: int
    width: float

    @classmethod
    def tuned(cls, threshold: float, recall: float, vectors: int) -> "StableHashing":
        """Choose LSH parameters for a dataset of `vectors` rows.

        Uses enough projections to separate that many orthogonal vectors, and enough hash tables
        to reach `recall`.
        """
        radius = max(math.sqrt(2 - 2 * threshold), _MIN_RADIUS)
        width = _BUCKET_WIDTH * radius
        p_near, p_far = (
            collision_probability(distance, width)
            for distance in (radius, math.sqrt(2))
        )
        num_projections = math.ceil(
            math.log(_FALSE_COLLISION_RATE / max(vectors, 1), p_far)
        )
        num_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(p_near**num_projections))
        )
        return cls(num_tables, num_projections, width)

    def buckets(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield (bucket, item) arrays with one entry per item and hash table."""
        multipliers = odd_multipliers(self.projections)
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            scopes, vectors = _as_matrix(rows["content"])
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            shifts, directions = _random_projections(
                self.tables * self.projections, unit_vectors.shape[1]
            )
            bins = np.floor(unit_vectors @ directions / self.width + shifts).astype(
                np.int64
            )
            hash_codes = (
                bins.view(np.uint64).reshape(len(rows), self.tables, -1) @ multipliers
            )
            table_salts = mix64(
                scopes.view(np.uint64)[:, None] + odd_multipliers(self.tables)
            )
            buckets = mix64(hash_codes + table_salts).view(np.int64)
            yield buckets.ravel(), rows["item"].to_numpy().repeat(self.tables)


@lru_cache(maxsize=2)
def _random_projections(count: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return seeded random shifts and Gaussian projection directions.

    Extra dimensions only append rows, so zero-padding a vector does not change its hash.
    """
    rng = np.random.default_rng(0)
    return rng.random(count), rng.standard_normal((dimensions, count))


def _as_matrix(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the scopes and a matrix of zero-padded vectors.

    Each vector is scaled by a power of two to avoid overflow when its values are squared.
    """
    values, lengths = flatten_lists(contents.field("embedding"))
    vectors = np.zeros((len(lengths), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = values.to_numpy()
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return contents.field("scope").to_numpy(), np.ldexp(vectors, -exponents)


def _cosine_matches(threshold: float, left: pa.Array, right: pa.Array) -> np.ndarray:
    scopes, vectors = _as_matrix(pa.concat_arrays([left, right]))
    squared_norms = (vectors**2).sum(axis=1)
    num_left = len(left)
    norm_products = np.sqrt(
        np.outer(squared_norms[:num_left], squared_norms[num_left:])
    )
    similarities = vectors[:num_left] @ vectors[num_left:].T / norm_products
    return (similarities >= threshold) & (scopes[:num_left, None] == scopes[num_left:])
