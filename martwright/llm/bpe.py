"""Byte-level BPE encoding and decoding.

Texts are split into pieces by `pretokenizer`. Each chunk's pieces are deduplicated, and only those
missing from the worker's cache are merged, in one vectorised batch. Token ids are stored as one
binary value per text, as little-endian unsigned integers, which is the format trainers read.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from martwright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from martwright.llm.pretokenizer import piece_offsets
from martwright.llm.runtime import (
    map_batches,
    apply_arrow_udf,
    apply_text_udf,
    text_chunks,
)
from martwright.llm.vocabulary import Vocabulary, VocabularyFile

TOKEN_ID_DTYPE = np.dtype("<u4")
# About 20 MB, which stays in the worker's memory even while it runs other operators.
_CACHED_PIECES = 150_000
# Vectorised merging iterates once per merge of the longest piece, so longer pieces use a heap.
_SHORT_PIECE = 48
_NO_MERGE = 2**31 - 1


def encode_documents(documents: DataFrame, vocabulary: VocabularyFile) -> DataFrame:
    """Encode each row's full `text` into (doc_id, ids, n_tokens, offsets), without a shuffle.

    `offsets` holds each token's starting UTF-8 byte offset, so any range of ids decodes to a known
    slice of the text. Null or empty text has no tokens. Special token strings are encoded as
    ordinary text. Duplicate rows are preserved, and other columns are ignored.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        coder = coder_of(vocabulary)
        for chunk in text_chunks(batch["text"]):
            ids, id_offsets = coder.encode(batch["text"][chunk])
            chunk_byte_offsets = lengths_to_offsets(coder.token_sizes[ids])
            token_counts = np.diff(id_offsets)
            offsets = (
                chunk_byte_offsets[:-1]
                - chunk_byte_offsets[id_offsets[:-1]].repeat(token_counts)
            ).astype("i4")
            yield batch["doc_id"][chunk], to_binary_array(
                ids, id_offsets
            ), token_counts, to_list_array(offsets, id_offsets)

    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "doc_id bigint, ids binary, n_tokens bigint, offsets array<int>"
    return map_batches(texts, encode_batch, schema)


def encode_ids(
    vocabulary: VocabularyFile,
    text: Column | str,
    end_id: int,
    dtype: np.dtype = TOKEN_ID_DTYPE,
) -> Column:
    """Encode text as a binary column of `dtype` token ids, with `end_id` appended."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, id_offsets = coder_of(vocabulary).encode(texts)
        terminated_ids = np.insert(ids.astype(dtype), id_offsets[1:], end_id)
        return to_binary_array(terminated_ids, id_offsets + np.arange(len(id_offsets)))

    return apply_text_udf(encode_batch, "binary", text)


def decode(vocabulary: VocabularyFile, ids: Column | str = "ids") -> Column:
    """Decode 32-bit token ids to bytes. Null decodes to empty bytes; unknown ids raise an error.

    The result is binary because a range of ids may start or end inside a multi-byte character.
    """

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        coder = coder_of(vocabulary)
        return pa.concat_arrays(
            [coder.decode(packed_ids[chunk]) for chunk in text_chunks(packed_ids)]
        )

    return apply_arrow_udf(decode_batch, "binary", ids)


@lru_cache(maxsize=1)
def coder_of(vocabulary: VocabularyFile) -> "Coder":
    """Return the worker's cached `Coder`, reusing its tables and piece cache across tasks."""
    return Coder(vocabulary.parse())


class Coder:
    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._whole = vocabulary.whole
        # Sentinel id outside the vocabulary. It separates pieces and is never merged.
        self._gap = max(vocabulary.tokens) + 1
        self._tokens = pa.array(
            map(vocabulary.tokens.get, range(self._gap)), pa.large_binary()
        )
        self.token_sizes = np.diff(to_byte_buffer(self._tokens)[1])
        byte_to_id = {
            token[0]: token_id
            for token_id, token in vocabulary.tokens.items()
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)])

        rules = [
            (left << 32 | right, *rule)
            for (left, right), rule in sorted(self._merges.items())
        ]
        merge_table = np.array([*rules, (np.iinfo(np.int64).max, _NO_MERGE, 0)])
        self._pairs, self._ranks, merged_ids = merge_table.T.copy()
        self._merged_at_rank = np.zeros(self._ranks[:-1].max(initial=0) + 1, np.int64)
        self._merged_at_rank[self._ranks[:-1]] = merged_ids[:-1]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_bounds = to_byte_buffer(texts)
        piece_bounds = piece_offsets(data, text_bounds)
        pieces = to_binary_array(data, piece_bounds).dictionary_encode()
        packed_ids, offsets = to_byte_buffer(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed_ids.view(TOKEN_ID_DTYPE),
            offsets[piece_bounds.searchsorted(text_bounds)] // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, bounds = to_byte_buffer(packed_ids)
        tokens = self._tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count or (bounds % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("these are not ids of this vocabulary")
        decoded_bytes, offsets = to_byte_buffer(tokens)
        return to_binary_array(
            decoded_bytes, offsets[bounds // TOKEN_ID_DTYPE.itemsize]
        )

    def _forget(self) -> None:
        self._cache = {
            piece: token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for piece, token_id in self._whole.items()
        }

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        if len(self._cache) > len(self._whole) + _CACHED_PIECES:
            self._forget()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._cache.get, pieces), object, len(pieces))
        is_cache_miss = ~packed_ids.astype(bool)
        is_short = np.diff(to_byte_buffer(distinct_pieces)[1]) <= _SHORT_PIECE
        short_indices = np.flatnonzero(is_cache_miss & is_short)
        packed_ids[short_indices] = self._merge_side_by_side(
            distinct_pieces.take(short_indices)
        ).to_numpy(zero_copy_only=False)
        self._cache.update(zip(pieces[short_indices], packed_ids[short_indices]))
        for long_index in np.flatnonzero(is_cache_miss & ~is_short):
            packed_ids[long_index] = self._merge_by_heap(pieces[long_index])
        return pa.array(packed_ids, pa.large_binary())

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        rule_indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[rule_indices] == pairs, self._ranks[rule_indices], _NO_MERGE
        )

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.Array:
        """Run vectorised BPE, merging each piece's leftmost lowest-rank pair per iteration."""
        data, offsets = to_byte_buffer(pieces)
        ids = np.insert(self._byte_ids[data], offsets, self._gap)
        ranks = np.append(self._ranks_of(ids[:-1], ids[1:]), _NO_MERGE)
        sentinel_indices = offsets + np.arange(len(offsets))
        while True:
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sentinel_indices
            )[:-1]
            has_merge = best_merges >> 32 != _NO_MERGE
            merge_indices = best_merges[has_merge] & 0xFFFFFFFF
            if not len(merge_indices):
                return to_binary_array(
                    np.delete(ids, sentinel_indices).astype(TOKEN_ID_DTYPE),
                    sentinel_indices - np.arange(len(sentinel_indices)),
                )
            ids[merge_indices] = self._merged_at_rank[ranks[merge_indices]]
            ids = np.delete(ids, merge_indices + 1)
            ranks = np.delete(ranks, merge_indices + 1)
            sentinel_indices -= lengths_to_offsets(has_merge)
            merge_indices -= np.arange(len(merge_indices))
            stale_indices = np.concatenate([merge_indices - 1, merge_indices])
            ranks[stale_indices] = self._ranks_of(
                ids[stale_indices], ids[stale_indices + 1]
            )

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Apply BPE merges to a single piece of any length using a heap, in O(n log n) time."""
        ids = [
            self._gap,
            *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(),
            self._gap,
        ]
        prev_index = list(range(-1, len(ids) - 1))
        next_index = list(range(1, len(ids) + 1))
        heap: list[tuple] = []

        def push_candidate(left: int, right: int) -> None:
            if rule := self._merges.get((ids[left], ids[right])):
                heapq.heappush(heap, (rule, left))

        for left, right in pairwise(range(len(ids))):
            push_candidate(left, right)
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_index[left]
            if self._merges.get((ids[left], ids[right])) == rule:
                ids[left], ids[right] = rule[1], self._gap
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return np.array(
            [token_id for token_id in ids if token_id != self._gap], TOKEN_ID_DTYPE
        ).tobytes()
