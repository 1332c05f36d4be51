"""Document fingerprints based on locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text is parsed bottom-up, starting from its code points. At each level, runs of a repeated symbol
are collapsed into one symbol, deterministic coin tossing (Cole and Vishkin, 1986) reduces the
alphabet to six labels, and a phrase starts at every local maximum. The hash of each phrase becomes
a symbol of the next level.

Each phrase boundary depends only on the five preceding symbols and the next one. The interior of a
substring therefore produces the same phrases and hashes regardless of its position, and an edit
changes only a few phrases per level.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    split,
    when,
)

from martwright.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    decode_code_points,
    run_start_mask,
    mix64,
    odd_multipliers,
    sequence_indices,
    concat_ranges,
    sorted_distinct,
)
from martwright.llm.runtime import map_batches, apply_text_udf, text_chunks

SKETCH_SIZE = 64
# Four rounds reduce 64-bit symbols to 128, 14, 8 and finally 6 labels.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = odd_multipliers(16)
# Sketches prioritise phrases of at least 16 code points, then 8, then 4. Short phrases are common
# to all texts in a language, but are needed as a fallback for very short texts.
_TIER_OF_LENGTH = np.array([3] * 4 + [2] * 4 + [1] * 8 + [0])
_CHUNK_BYTES = 2**17


def fingerprint(text: Column | str = "text") -> Column:
    """Return the full-text hash followed by a sketch of phrase hashes, as space-separated hex.

    The sketch holds the `SKETCH_SIZE` smallest hashes across the text, so a fingerprint is always
    under 600 characters. The result depends only on the text. Null is treated as an empty string.
    """
    return apply_text_udf(fingerprints_of, "string", text, chunk_bytes=_CHUNK_BYTES)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts (even empty), 0 for unrelated texts, and null if either is null.
    """
    left_hashes, right_hashes = (split(column, " ") for column in (left, right))
    left_sketch, right_sketch = (
        F.slice(hashes, 2, SKETCH_SIZE) for hashes in (left_hashes, right_hashes)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE
    )
    intersection = array_intersect(
        array_intersect(left_sketch, right_sketch), union_sketch
    )
    similarity = array_size(intersection) / greatest(array_size(union_sketch), lit(1))
    return when(left_hashes == right_hashes, 1.0).otherwise(similarity)


def phrase_signatures(documents: DataFrame, min_length: int = 64) -> DataFrame:
    """Return (doc_id, start, length, signature) for all phrases of at least `min_length`.

    `start` (zero-based) and `length` are in code points. Phrases with the same signature have the
    same text, so it can be used as a join key to find shared passages. Null and empty texts produce
    no phrases, duplicate rows produce duplicate phrases, and other columns are ignored.
    """
    texts_df = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "doc_id bigint, start int, length int, signature bigint"
    return map_batches(texts_df, partial(_extract_long_phrases, min_length), schema)


class Level(NamedTuple):
    """One level of the parse tree for a batch of texts.

    `names` holds the symbol hashes. `places` holds each symbol's starting code point offset, and
    `offsets` the index of each text's first symbol; both end with the total count. `new` flags
    symbols that are not in the previous level.
    """

    names: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    new: np.ndarray

    def grouped(
        self, is_boundary: np.ndarray
    ) -> tuple["Level", np.ndarray, np.ndarray]:
        """Group symbols at the given boundaries and return (parent level, starts, sizes).

        The caller must compute the group hashes; each is initialised to the group's first symbol.
        """
        boundaries = np.flatnonzero(is_boundary)
        sizes = np.diff(boundaries)
        parent_fields = (
            self.names[boundaries[:-1]],
            self.places[boundaries],
            boundaries.searchsorted(self.offsets),
            sizes > 1,
        )
        return Level(*parent_fields), boundaries[:-1], sizes


def parse(texts: pa.Array) -> Iterator[Level]:
    """Yield parse levels bottom-up, from code points to a single root symbol per text."""
    data, text_byte_offsets = to_byte_buffer(texts)
    code_points, char_byte_offsets = decode_code_points(data)
    offsets = char_byte_offsets.searchsorted(text_byte_offsets)
    hashes = mix64(code_points + GOLDEN_RATIO_64)
    level = Level(
        hashes,
        np.arange(len(code_points) + 1),
        offsets,
        np.zeros(len(code_points), bool),
    )
    yield level
    while np.diff(level.offsets).max() > 1:
        level = _group_into_phrases(_collapse_runs(level))
        yield level


def _collapse_runs(level: Level) -> Level:
    is_boundary = np.append(run_start_mask(level.names), True)
    is_boundary[level.offsets] = True
    parent, _, sizes = level.grouped(is_boundary)
    run_indices = np.flatnonzero(parent.new)
    parent.names[run_indices] = mix64(
        mix64(parent.names[run_indices]) + sizes[run_indices].view(np.uint64)
    )
    return parent


def _group_into_phrases(level: Level) -> Level:
    is_non_empty = np.diff(level.offsets) > 0
    first_indices = level.offsets[:-1][is_non_empty]
    last_indices = level.offsets[1:][is_non_empty] - 1
    labels = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, first_indices)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[first_indices + 1] = is_boundary[last_indices] = False
    is_boundary[level.offsets] = True

    parent, starts, sizes = level.grouped(is_boundary)
    prefix_sums = np.cumsum(
        level.names * _POSITION_MULTIPLIERS[concat_ranges(0, sizes)]
    )[starts + sizes - 1]
    hashes = np.where(
        parent.new, mix64(np.diff(prefix_sums, prepend=np.uint64(0))), parent.names
    )
    return parent._replace(names=hashes, new=parent.new | level.new[starts])


def _deterministic_coin_toss(
    labels: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Relabel using the index and value of the lowest bit that differs from the previous label.

    Adjacent labels that were distinct remain distinct.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[first_indices] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    levels = parse(texts)
    level = next(levels)
    keys = [np.empty(0, np.int64)]
    for level in levels:
        tiers = _TIER_OF_LENGTH.take(np.diff(level.places), mode="clip")
        level_keys = (
            sequence_indices(np.diff(level.offsets)) << 32
            | tiers << 30
            | (level.names >> 34).view(np.int64)
        )
        keys.append(level_keys[level.new])
    root_hashes = np.zeros(len(texts), np.uint64)
    root_hashes[np.diff(level.offsets) > 0] = level.names

    keys = sorted_distinct(np.concatenate(keys))
    sketches = np.split(
        keys.astype(">u4"), keys.searchsorted(np.arange(1, len(texts)) << 32)
    )
    return pa.array(
        f"{root:016x} {sketch[:SKETCH_SIZE].tobytes().hex(' ', 4)}".rstrip()
        for root, sketch in zip(root_hashes.tolist(), sketches)
    )


def _extract_long_phrases(min_length: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
        for hashes, positions, offsets, is_new in parse(batch["text"][chunk]):
            lengths = np.diff(positions)
            phrase_indices = np.flatnonzero(is_new & (lengths >= min_length))
            text_indices = offsets.searchsorted(phrase_indices, "right") - 1
            starts = positions[phrase_indices] - positions[offsets[text_indices]]
            yield batch["doc_id"][chunk].take(text_indices), starts, lengths[
                phrase_indices
            ], hashes[phrase_indices].view("i8")
