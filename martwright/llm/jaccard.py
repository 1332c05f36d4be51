"""Near-duplicate document detection by Jaccard similarity of word n-grams.

An LSH forest generates candidate pairs, which are verified by computing Jaccard similarity on the
full n-gram sets. N-grams are compared by their 64-bit hashes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from martwright.llm.arrays import run_start_mask, sequence_indices, sorted_distinct
from martwright.llm.forest import LSHForest
from martwright.llm.linking import CELL_BYTES, collapse_copies, cluster_near_duplicates
from martwright.llm.runtime import apply_text_udf, stored, to_struct_array
from martwright.llm.tables import deduplicate_by_id
from martwright.llm.words import Words, ngram_hashes

_BATCH_COLUMNS = 4096


@stored
def near_duplicate_texts(
    documents: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.99999,
    forest: LSHForest = LSHForest(),
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Cluster by full `text` and return (doc_id, n_links, component_id, kept) for each `doc_id`.

    Two documents are linked if the Jaccard similarity of their sets of `ngram` consecutive words is
    at least `threshold`. `n_links` is the document's link count, including exact duplicates.
    `component_id` is the minimum id in its connected component, and `kept` is true for the document
    with that id.

    A text with fewer than `ngram` words is a single n-gram, so it only links to its duplicates.
    Texts that are null or have no words are never linked. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored; empty input gives an empty
    result.

    Args:
        recall: probability of finding a pair exactly at the threshold. Recall is higher for more
            similar pairs, and pairs below the threshold are never linked.
        forest: the default suits thresholds of 0.75 and above. Lower ones need a lower `min_depth`.
        cell_bytes: approximate text size of the cells that large buckets are split into. A task
            compares two cells at a time.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and ngram >= 1):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and ngram be positive"
        )
    texts_df = deduplicate_by_id(documents, "doc_id", "text").select(
        col("doc_id").alias("id"), make_valid_utf8("text").alias("text")
    )
    signature_schema = "bytes int, digest binary, paths array<binary>"
    signature = apply_text_udf(
        partial(_minhash_signatures, forest, ngram), signature_schema, "text"
    )
    members_df = collapse_copies(
        texts_df.select("id", signature.alias("of")).select("id", "of.*")
    )
    buckets_df = forest.buckets(members_df.filter("id = item"), threshold, recall)
    compare = partial(_jaccard_matches, threshold, ngram)
    clusters_df = cluster_near_duplicates(
        members_df, buckets_df, texts_df.toDF("item", "content"), compare, cell_bytes
    )
    return clusters_df.withColumnRenamed("id", "doc_id")


def _ngram_hash_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    words = Words(texts)
    hashes = ngram_hashes(words.hashes, ngram)
    return [
        (
            sorted_distinct(hashes[start : end - ngram + 1])
            if end - start >= ngram
            else ngram_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _minhash_signatures(forest: LSHForest, ngram: int, texts: pa.Array) -> pa.Array:
    hash_sets = _ngram_hash_sets(texts, ngram)
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in hash_sets
    ]
    return to_struct_array(
        bytes=pc.binary_length(texts),
        digest=pa.array(digests, pa.binary()),
        paths=forest.paths(
            np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets])
        ),
    )


def _jaccard_matches(
    threshold: float, ngram: int, left: pa.Array, right: pa.Array
) -> np.ndarray:
    hash_sets = _ngram_hash_sets(pa.concat_arrays([left, right]), ngram)
    set_sizes = np.array([len(hashes) for hashes in hash_sets])
    num_left = len(left)
    overlap = _intersection_sizes(np.concatenate(hash_sets), set_sizes, num_left)
    return (
        overlap / (set_sizes[:num_left, None] + set_sizes[num_left:] - overlap)
        >= threshold
    )


def _intersection_sizes(
    hashes: np.ndarray, set_sizes: np.ndarray, num_left: int
) -> np.ndarray:
    """Return pairwise intersection sizes between the first `num_left` sets and the remaining sets.

    Computed as a product of incidence matrices, restricted to elements present on both sides.
    """
    order = np.argsort(hashes)
    set_ids = sequence_indices(set_sizes)[order]
    ngram_ids = np.cumsum(run_start_mask(hashes[order])) - 1
    present_by_side = np.zeros((2, ngram_ids[-1] + 1), bool)
    present_by_side[(set_ids >= num_left).astype(int), ngram_ids] = True
    is_shared = present_by_side.all(axis=0)
    set_ids = set_ids[is_shared[ngram_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]

    overlap = np.zeros((num_left, len(set_sizes) - num_left))
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _BATCH_COLUMNS):
        width = min(_BATCH_COLUMNS, num_columns - start)
        chunk = slice(*column_ids.searchsorted([start, start + width]))
        incidence = np.zeros((len(set_sizes), width), np.float32)
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        overlap += incidence[:num_left] @ incidence[num_left:].T
    return overlap
