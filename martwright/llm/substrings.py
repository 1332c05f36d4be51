"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

A *window* is `min_words` consecutive words. Its *anchor* is the n-gram of `seed_words` words in it
that has the lowest hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually
select the same anchor, and identical windows always do, so no repeat is missed.

1. Documents are joined on their anchors. Each occurrence is paired only with the anchor's first
   occurrence in the corpus, forming a *seed*. A passage in N documents thus yields O(N) seeds.
2. Each seed is extended left and right while both documents match. Matches at least one window
   long are kept, and overlapping ones are merged into maximal repeats.
3. Two later documents may keep matching each other where the first one differs. Windows that the
   extension did not cover are therefore matched against each other. There are few of them, and
   this step makes the result exact.

Words and windows are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    struct,
    xxhash64,
)

from martwright.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_lists,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)
from martwright.llm.runtime import (
    map_batches,
    apply_text_udf,
    stored,
    to_struct_array,
    text_chunks,
)
from martwright.llm.tables import deduplicate_by_id
from martwright.llm.words import Words, ngram_hashes
from martwright.operators.lookup import find_hot_keys, lookup
from martwright.sources.scratch import materialize

# Source documents are joined to seeds in blocks of this many words, with a margin on each side.
_BLOCK_WORDS = 32
_CUT_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start int, end int>>"


def remove_repeats(
    documents: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Return (doc_id, text, n_words, n_removed, spans) with every repeat removed from the text.

    See `find_repeats` for the definition of a repeat, and `cut_repeats` for the output columns.
    The result has one row per `doc_id`.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return cut_repeats(
        documents, _find_repeat_spans(documents, _SeedExtender(min_words, seed_words))
    )


def find_repeats(
    documents: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Return (doc_id, spans) for documents that repeat a passage from a document with a lower id.

    Spans are zero-based, end-exclusive (start, end) word offsets and may overlap. Together they
    cover exactly the windows that also occur in a document with a lower `doc_id`. Repeats within a
    single document are ignored. Null, empty and too-short texts have no windows. Rows with a null
    id are dropped, and for duplicate ids the maximum text is used. Columns other than `doc_id` and
    `text` are ignored.

    Args:
        seed_words: only affects performance. Shorter seeds mean fewer anchors but more spurious
            matches.
    """
    return _find_repeat_spans(
        deduplicate_by_id(documents, "doc_id", "text"),
        _SeedExtender(min_words, seed_words),
    )


def cut_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return `documents` with the spans in `repeats` removed from `text`. Ids must be unique.

    Each word is removed along with its trailing whitespace. The remaining text is unchanged, and
    nulls are preserved. `n_words` is the original word count, `n_removed` is the number of words
    removed, and `spans` lists the maximal repeats in order. Existing columns with these names are
    overwritten.
    """
    joined_df = documents.select("doc_id", struct("*").alias("row")).join(
        repeats, "doc_id", "left"
    )
    joined_df = joined_df.select(
        "row",
        apply_text_udf(_remove_spans, _CUT_RESULT_SCHEMA, "row.text", "spans").alias(
            "cut"
        ),
    )
    passthrough_columns = documents.drop("n_words", "n_removed", "spans").columns
    columns = {name: col("row")[name] for name in passthrough_columns}
    columns["text"] = coalesce("cut.text", "row.text")
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return joined_df.select(
        *aliased_columns, "cut.n_words", "cut.n_removed", "cut.spans"
    )


@dataclass(frozen=True)
class _SeedExtender:
    """Per-document steps: anchor selection, block extraction and seed extension."""

    min_words: int
    seed_words: int

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend past its anchor on either side."""
        return self.min_words - self.seed_words

    def winnow(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, anchor start index and anchor hash of every window."""
        windows = words.gram_starts(self.min_words)
        gram_hashes = ngram_hashes(words.hashes, self.seed_words)
        if not len(windows):
            return windows, windows, gram_hashes[:0]
        anchors = (
            windows
            + sliding_window_view(gram_hashes, self.reach + 1).argmin(axis=1)[windows]
        )
        return windows, anchors, gram_hashes[anchors]

    def anchors(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in text_chunks(batch["text"]):
            words = Words(batch["text"][chunk])
            _, anchors, hashes = self.winnow(words)
            is_new = run_start_mask(anchors)
            text_idx = words.text_of(anchors[is_new])
            positions = anchors[is_new] - words.offsets[text_idx]
            yield hashes[is_new].view(np.int64), batch["doc_id"][chunk].take(
                text_idx
            ), positions

    def excerpts(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the text of the requested `blocks`, with the margins needed for seed extension."""
        for chunk in text_chunks(batch["text"]):
            words = Words(batch["text"][chunk])
            blocks, counts = flatten_lists(batch["blocks"][chunk])
            text_idx = sequence_indices(counts)
            block_starts = words.offsets[text_idx] + blocks.to_numpy() * _BLOCK_WORDS
            starts = np.maximum(block_starts - self.reach, words.offsets[text_idx])
            ends = np.minimum(
                block_starts + _BLOCK_WORDS + self.min_words,
                words.offsets[text_idx + 1],
            )
            sizes = words.ends[ends - 1] - words.starts[starts]
            excerpts = to_binary_array(
                words.data[concat_ranges(words.starts[starts], sizes)],
                lengths_to_offsets(sizes),
            )
            yield batch["doc_id"][chunk].take(text_idx), blocks, starts - words.offsets[
                text_idx
            ], excerpts

    def extend(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield (doc_id, start, end, window) for repeats and for uncovered windows.

        `window` is null for a repeat and holds the hash of an uncovered window.
        """
        for chunk in text_chunks(batch["text"]):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            words = Words(batch["text"][chunk])
            seeds, source_ids, starts, ends = self._matches(
                words, batch["blocks"][chunk]
            )
            is_repeat = (ends - starts >= self.min_words) & (
                source_ids < doc_ids[words.text_of(seeds)]
            )
            repeats = merge_spans(starts[is_repeat], ends[is_repeat])
            yield *_to_document_spans(doc_ids, words, *repeats), pa.nulls(
                len(repeats[0])
            )

            windows, anchors, _ = self.winnow(words)
            seed_by_word = np.full(len(words.starts), -1)
            seed_by_word[seeds] = np.arange(len(seeds))
            seed_idx = seed_by_word[anchors]
            exceeds_match = (windows < starts[seed_idx]) | (
                windows + self.min_words > ends[seed_idx]
            )
            uncovered = windows[(seed_idx >= 0) & exceeds_match]
            hashes = ngram_hashes(words.hashes, self.min_words)[uncovered].view(
                np.int64
            )
            yield *_to_document_spans(
                doc_ids, words, uncovered, uncovered + self.min_words
            ), hashes

    def _matches(self, words: Words, source_blocks: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each seed's start index, source document id, and matching span (start, end)."""
        blocks, block_counts = flatten_lists(source_blocks)
        seeds, seed_counts = flatten_lists(blocks.field("seeds"))
        block_idx = sequence_indices(seed_counts)
        text_idx = sequence_indices(block_counts)[block_idx]
        excerpts = Words(blocks.field("excerpt"))
        target_pos = words.offsets[text_idx] + seeds.field("position").to_numpy()
        base_offsets = excerpts.offsets[:-1] - blocks.field("first").to_numpy()
        source_pos = base_offsets[block_idx] + seeds.field("source_position").to_numpy()

        def count_matching_words(steps: np.ndarray, limits: np.ndarray) -> np.ndarray:
            target_hashes = words.hashes.take(target_pos + steps[:, None], mode="clip")
            source_hashes = excerpts.hashes.take(
                source_pos + steps[:, None], mode="clip"
            )
            return np.minimum(
                np.logical_and.accumulate(target_hashes == source_hashes).sum(axis=0),
                limits,
            )

        max_left = np.minimum(
            target_pos - words.offsets[text_idx],
            source_pos - excerpts.offsets[block_idx],
        )
        max_right = np.minimum(
            words.offsets[text_idx + 1] - target_pos,
            excerpts.offsets[block_idx + 1] - source_pos,
        )
        starts = target_pos - count_matching_words(-1 - np.arange(self.reach), max_left)
        ends = target_pos + count_matching_words(np.arange(self.min_words), max_right)
        return target_pos, blocks.field("source").to_numpy()[block_idx], starts, ends


def _to_document_spans(
    doc_ids: np.ndarray, words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    text_idx = words.text_of(starts)
    return (
        doc_ids[text_idx],
        starts - words.offsets[text_idx],
        ends - words.offsets[text_idx],
    )


@stored
def _find_repeat_spans(documents: DataFrame, seeding: _SeedExtender) -> DataFrame:
    extended_df = _extend_seeds(documents, _find_seeds(documents, seeding), seeding)
    uncovered_df = extended_df.filter(col("window").isNotNull())
    shared_windows_df = (
        uncovered_df.groupBy("window")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    duplicates_df = (
        lookup(uncovered_df, shared_windows_df, "window")
        .filter("doc_id > first")
        .select(*extended_df.columns)
    )
    spans = extended_df.filter(col("window").isNull()).union(duplicates_df)
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


@stored
def _find_seeds(documents: DataFrame, seeding: _SeedExtender) -> DataFrame:
    """Return (doc_id, source, block, seeds), grouping each document's seeds by source block."""
    schema = "anchor bigint, doc_id bigint, position int"
    anchors_df = _with_first_and_last(
        materialize(map_batches(documents, seeding.anchors, schema))
    )
    seed = struct("position", col("first.position").alias("source_position"))
    return (
        anchors_df.filter("first.doc_id < last AND first <> struct(doc_id, position)")
        .groupBy(
            "doc_id",
            col("first.doc_id").alias("source"),
            expr(f"first.position DIV {_BLOCK_WORDS}").alias("block"),
        )
        .agg(collect_list(seed).alias("seeds"))
    )


def _with_first_and_last(anchors_df: DataFrame) -> DataFrame:
    """Add each anchor's `first` occurrence and `last` document, shuffling the anchors only once.

    Hot anchors, which are too frequent for one task, are aggregated map-side and their results
    broadcast. Their number is less than twice the number of shuffle partitions.
    """
    aggregates = {"first": F.min(struct("doc_id", "position")), "last": F.max("doc_id")}
    hot_hashes = [
        key for keys in find_hot_keys(anchors_df, ["anchor"]).values() for key in keys
    ]
    is_hot = xxhash64("anchor").isin(hot_hashes)
    hot_df = anchors_df.filter(is_hot)
    hot_agg_df = hot_df.groupBy("anchor").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    anchor_window = Window.partitionBy("anchor")
    return (
        anchors_df.filter(~is_hot)
        .withColumns(
            {name: agg.over(anchor_window) for name, agg in aggregates.items()}
        )
        .unionByName(hot_df.join(broadcast(hot_agg_df), "anchor"))
    )


@stored
def _extend_seeds(
    documents: DataFrame, seeds: DataFrame, seeding: _SeedExtender
) -> DataFrame:
    """Join each document to the source blocks its seeds reference, then extend the seeds.

    Both collected arrays are bounded by the length of a single document.
    """
    requested_blocks_df = seeds.groupBy(col("source").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    schema = "source bigint, block bigint, first int, excerpt binary"
    excerpts_df = map_batches(
        documents.join(requested_blocks_df, "doc_id"), seeding.excerpts, schema
    )
    source_blocks_df = (
        lookup(seeds, excerpts_df, ["source", "block"], spread_by="doc_id")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list(struct("source", "first", "excerpt", "seeds")).alias("blocks")
        )
    )
    schema = "doc_id bigint, start int, end int, window bigint"
    return map_batches(
        documents.join(source_blocks_df, "doc_id"), seeding.extend, schema
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text. The resulting `text` is null if it had no spans."""
    words = Words(texts)
    flat_spans, counts = flatten_lists(spans)
    # Leave a one-index gap after each text so that merging adjacent spans never crosses texts.
    base_offsets = words.offsets + np.arange(len(texts) + 1)
    starts, ends = (
        base_offsets[sequence_indices(counts)] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    starts, ends = merge_spans(starts, ends + 1)
    text_idx = base_offsets.searchsorted(starts, "right") - 1
    starts = starts - base_offsets[text_idx]
    ends = ends - 1 - base_offsets[text_idx]

    byte_starts = words.starts[words.offsets[text_idx] + starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[text_idx] + ends
    ]
    sizes = np.minimum(next_word_starts, words.bounds[text_idx + 1]) - byte_starts
    span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, sizes))
    cleaned_texts = to_binary_array(
        remaining_bytes, words.bounds - lengths_to_offsets(sizes)[span_offsets]
    )
    return to_struct_array(
        text=cleaned_texts.take(pa.array(np.arange(len(texts)), mask=counts == 0)),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        spans=to_list_array(to_struct_array(start=starts, end=ends), span_offsets),
    )
