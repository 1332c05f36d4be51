"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
Words are not normalized.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data, bounds: the concatenated UTF-8 bytes of all texts, and the byte offsets of the texts.
        starts, ends: the byte offsets of each word in `data`.
        offsets, counts: the index of each text's first word, and its word count.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_byte_buffer(texts)
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
            bytes_left = word_ends - chunk_starts
            chunks = (
                uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_word_idx]
        ends = self.ends[long_word_idx]
        tail_counts = (ends - starts - 1) // 8
        tail_hashes = hash_chunks(
            starts.repeat(tail_counts) + 8 * concat_ranges(1, tail_counts),
            ends.repeat(tail_counts),
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_idx, side="right") - 1


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words, including those that cross text boundaries."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[shift : shift + count]
    return mix64(hashes)
