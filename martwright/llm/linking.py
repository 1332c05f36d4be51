"""Compute exact link counts and near-duplicate clusters from locality-sensitive hash buckets.

Row pairs are never materialised, because a thousand near-duplicates would produce half a million
pairs per hash table. Instead:

1. Exact duplicates are collapsed into one representative *item*.
2. Each item that shares a bucket is assigned to its largest bucket, and large buckets are split
   into *cells* of bounded size. This concentrates similar items in a few cells.
3. Two cells are paired once if any bucket contains items from both, and each cell is paired with
   itself. The items of a cell pair are compared exactly, as one matrix, producing one row per
   linked item: a link count and a single edge that preserves connectivity.

Any two items that share a bucket belong to exactly one cell pair, so links are neither lost nor
double-counted, and no comparison involves more than two cells.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from martwright.llm.membership import might_contain
from martwright.llm.runtime import map_batches, stored
from martwright.operators.candidates import candidate_pairs
from martwright.operators.components import connected_components
from martwright.operators.lookup import lookup
from martwright.operators.sizing import shuffle_partitions
from martwright.sources.scratch import materialize

# Takes the contents of two cells and returns a boolean matrix marking the linked item pairs.
Compare = Callable[[pa.Array, pa.Array], np.ndarray]

CELL_BYTES = 2**18
_CELL_ITEMS = 512


@stored
def collapse_copies(rows: DataFrame) -> DataFrame:
    """Add `item` (the minimum `id` per `digest`) and `copies` (the row count per `digest`).

    Rows with a null digest are treated as unique.
    """
    rows = materialize(rows)
    duplicates_df = (
        rows.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("item"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup(rows, duplicates_df, "digest", "left", spread_by="id").withColumns(
        {"item": coalesce("item", "id"), "copies": coalesce("copies", lit(1))}
    )


def cluster_near_duplicates(
    members: DataFrame,
    buckets: DataFrame,
    contents: DataFrame,
    compare: Compare,
    cell_bytes: int,
) -> DataFrame:
    """Return (id, n_links, component_id, kept) for each row of `members`.

    Args:
        members: output of `collapse_copies`, with each row's content size in `bytes`.
        buckets: distinct (bucket, item) rows. Should be cheap to scan more than once.
        contents: (item, content) rows; `content` is passed to `compare`.
    """
    items_df = members.filter("id = item").select("item", "copies", "bytes")
    links_df = _find_links(items_df, buckets, contents, compare, cell_bytes)
    edges_df = (
        links_df.filter("item <> other")
        .select(col("item").alias("node"), "other")
        .distinct()
    )
    linked_items_df = (
        links_df.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(edges_df).select(
                col("node").alias("item"), "component"
            ),
            "item",
        )
    )
    component_id = coalesce("component", "item")
    return lookup(
        members.select("id", "item", "copies"), linked_items_df, "item", "left"
    ).select(
        "id",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )


@stored
def _find_links(
    items: DataFrame,
    buckets: DataFrame,
    contents: DataFrame,
    compare: Compare,
    cell_bytes: int,
) -> DataFrame:
    """Return (item, links, other) for each cell pair in which the item has links."""
    bucket_sizes_df = buckets.groupBy("bucket").count().filter("count > 1")
    shared_buckets_df = materialize(lookup(buckets, bucket_sizes_df, "bucket"))
    assignments_df = _assign_cells(shared_buckets_df, items, cell_bytes)

    bucket_cells_df = (
        shared_buckets_df.join(assignments_df, "item")
        .select("bucket", col("cell").alias("item"))
        .distinct()
    )
    cell_pairs_df = materialize(
        candidate_pairs(materialize(bucket_cells_df), ["bucket"])
        .toDF("one", "two")
        .union(assignments_df.select("cell", "cell"))
        .distinct()
    )
    cells_df = materialize(
        assignments_df.join(
            contents.filter(might_contain(assignments_df, "item")), "item"
        )
        .groupBy("cell")
        .agg(collect_list(struct("item", "copies", "content")).alias("items"))
    )
    # Joining the cell contents greatly increases row size, so Spark must not coalesce partitions.
    joined_df = cell_pairs_df.repartition(shuffle_partitions(cell_pairs_df), "one")
    joined_df = lookup(
        joined_df, cells_df.toDF("one", "left"), "one", keys_like=cell_pairs_df
    )
    joined_df = lookup(
        joined_df,
        cells_df.toDF("two", "right"),
        "two",
        spread_by="one",
        keys_like=cell_pairs_df,
    )
    return map_batches(
        joined_df,
        partial(_compare_cells, compare),
        "item bigint, links bigint, other bigint",
    )


@stored
def _assign_cells(shared: DataFrame, items: DataFrame, cell_bytes: int) -> DataFrame:
    """Return (item, copies, cell) for the items that share a bucket."""
    largest_bucket = F.max(struct("count", "bucket"))["bucket"].alias("home")
    item_buckets_df = materialize(
        shared.groupBy("item").agg(largest_bucket).join(items, "item")
    )
    bucket_bytes = F.sum(greatest("bytes", lit(cell_bytes / _CELL_ITEMS)))
    cell_counts_df = item_buckets_df.groupBy("home").agg(
        ceil(bucket_bytes / cell_bytes).alias("cells")
    )
    cell_id = xxhash64("home", pmod(xxhash64("item"), col("cells")))
    return lookup(item_buckets_df, cell_counts_df, "home").select(
        "item", "copies", cell_id.alias("cell")
    )


def _compare_cells(compare: Compare, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    results = []
    for left_cell_id, right_cell_id, left, right in zip(
        *(batch[name] for name in ("one", "two", "left", "right"))
    ):
        left_items, left_copies, left_contents = left.values.flatten()
        right_items, right_copies, right_contents = right.values.flatten()
        adjacency = compare(left_contents, right_contents)
        if left_cell_id == right_cell_id:
            np.fill_diagonal(adjacency, False)
        if adjacency.any():
            left_components, right_components = _min_connected_items(
                adjacency, left_items, right_items
            )
            results.append(
                np.stack(
                    [left_items, adjacency @ right_copies.to_numpy(), left_components]
                )
            )
            # In a self-comparison the left side already counts all links; the right only adds edges.
            right_links = (left_copies.to_numpy() @ adjacency) * (
                left_cell_id != right_cell_id
            )
            results.append(np.stack([right_items, right_links, right_components]))
    if results:
        item_ids, link_counts, component_ids = output = np.concatenate(results, axis=1)
        yield output[:, (link_counts > 0) | (item_ids != component_ids)]


def _min_connected_items(
    adjacency: np.ndarray, left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id in each item's connected component of the bipartite graph."""
    left, right = left.to_numpy(), right.to_numpy()
    while True:
        left = np.minimum(left, np.where(adjacency, right, left[:, None]).min(axis=1))
        next_right = np.minimum(
            right, np.where(adjacency, left[:, None], right).min(axis=0)
        )
        if np.array_equal(next_right, right):
            return left, right
        right = next_right
