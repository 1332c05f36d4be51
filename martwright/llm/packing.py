"""Pack tokenised documents into training sequences that each hold the target mix of sources.

Each source is a queue of tokens: its documents concatenated in a deterministic shuffled order. A
sequence is one round of deficit round-robin (Shreedhar and Varghese, 1995). Each queue in turn is
credited its share of the remaining capacity, emits as many whole tokens as that credit covers, and
carries the remainder into the next round as its deficit. Capacity left unused by an empty queue
goes to the others.

The deficits at the start of a round can be computed from the round number alone. Each task can
therefore compute its part of the schedule independently, and the result matches a single
sequential pass regardless of how the corpus is partitioned.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)
from martwright.llm.bpe import TOKEN_ID_DTYPE, encode_ids
from martwright.llm.runtime import map_batches, stored, text_chunks
from martwright.llm.tables import deduplicate_by_id
from martwright.llm.vocabulary import VocabularyFile
from martwright.operators.sizing import shuffle_partitions

# Proportions are rounded to integer weights on this scale, with a minimum weight of 1 per queue.
_PARTS = 2**16
# When no proportions are given, this many of the largest sources get a dedicated queue.
MAX_DEDICATED_QUEUES = 63


def pack_documents(
    documents: DataFrame,
    vocabulary: VocabularyFile,
    end_id: int,
    length: int = 2048,
    proportions: Mapping[str | None, float] | None = None,
    grain: int = 1,
) -> DataFrame:
    """Tokenise documents, split them into pieces, and assign each piece a sequence and offset.

    Returns (doc_id, source, doc_tokens, start, length, sequence_id, offset, ids). `start` is the
    piece's token offset in its document, and `offset` is its offset in the sequence. `ids` is
    binary, as in `bpe`. Every token is in exactly one piece, and all sequences but the last are full.

    Each document's tokens are followed by `end_id`, so a null or empty text yields just that token.
    Long documents span as many sequences as needed. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the maximum text. Columns other than `doc_id`, `text` and `source`
    are ignored. Empty input produces an empty result.

    Args:
        proportions: the weight of each source. The key None covers null and unlisted sources;
            without it they get the minimum weight. No data is dropped or repeated to meet the
            proportions: they apply among the sources that still have tokens. Defaults to each
            source's share of the corpus, so that all sources are exhausted together.
        grain: queues emit multiples of this many tokens, which must divide `length`. A larger grain
            splits documents less often, but meets the proportions only across several sequences. A
            queue's final grain can leave its sequence short.
    """
    if grain < 1 or length < 1 or length % grain:
        raise ValueError("grain must be positive and divide length")
    if proportions is not None and not (proportions and min(proportions.values()) > 0):
        raise ValueError("proportions must be positive")
    width = np.min_scalar_type(max(*vocabulary.parse().tokens, end_id))
    tokenized_df = _tokenize_documents(documents, vocabulary, end_id, width)

    queues = _build_queues(tokenized_df, proportions, grain)
    queued_df = _with_positions(
        tokenized_df.withColumn("queue", _queue_number(list(queues)))
    )
    schema = (
        "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
        "sequence_id bigint, offset bigint, ids binary"
    )
    schedule = Schedule(tuple(queues.values()), length, grain)
    return map_batches(
        queued_df, partial(_split_batch_into_pieces, schedule, width), schema
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return (sequence_id, n_tokens, ids, pieces) from the result of `pack_documents`.

    `ids` is padded to `length`, unless its own length is a power of two. `pieces` lists (offset,
    length, doc_id, start), from which a trainer builds its attention mask.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length).cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids,
            padded_length * TOKEN_ID_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


class Queue(NamedTuple):
    tokens: int
    weight: int


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule. Queues must be listed in the order they are exhausted."""

    queues: Sequence[Queue]
    length: int
    grain: int = 1

    def turns(
        self, queue_index: int, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, sequence offset) of the tokens a queue emits in each of `rounds`."""
        capacity = np.full(len(rounds), self.length // self.grain)
        prior_capacity, filled = rounds * capacity, 0
        for tokens, grains, weight, remaining_weight in self._terms()[
            : queue_index + 1
        ]:
            credit, deficit = _mul_divmod(prior_capacity, weight, remaining_weight)
            consumed = np.minimum(credit, grains)
            allocated = np.minimum(
                (deficit + capacity * weight) // remaining_weight, grains - consumed
            )
            start, end = np.minimum(
                np.stack([consumed, consumed + allocated]) * self.grain, tokens
            )
            prior_capacity = prior_capacity - consumed
            capacity = capacity - allocated
            filled = filled + end - start
        return start, end, filled - (end - start)

    def round_of(self, queue_index: int, positions: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits each token position (the inverse of `turns`)."""
        *preceding, (_, _, weight, remaining_weight) = self._terms()[: queue_index + 1]
        required = -_mul_divmod(
            -(positions // self.grain + 1), remaining_weight, weight
        )[0]
        for _, grains, weight, remaining_weight in reversed(preceding):
            required = np.minimum(
                required + grains,
                _mul_divmod(required - 1, remaining_weight, remaining_weight - weight)[
                    0
                ]
                + 1,
            )
        return (required - 1) // (self.length // self.grain)

    def _terms(self) -> list[tuple[int, int, int, int]]:
        """Return (token count, grain count, weight, inclusive suffix sum of weights) per queue."""
        remaining_weights = np.cumsum([weight for _, weight in reversed(self.queues)])[
            ::-1
        ].tolist()
        return [
            (tokens, -(tokens // -self.grain), weight, remaining_weight)
            for (tokens, weight), remaining_weight in zip(
                self.queues, remaining_weights
            )
        ]


def _mul_divmod(
    values: np.ndarray, multiplier: int, divisor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `divmod(values * multiplier, divisor)` without overflowing in the product."""
    quotient, remainder = np.divmod(values, divisor)
    carry, final_remainder = np.divmod(remainder * multiplier, divisor)
    return quotient * multiplier + carry, final_remainder


@stored
def _tokenize_documents(
    documents: DataFrame, vocabulary: VocabularyFile, end_id: int, width: np.dtype
) -> DataFrame:
    tokenized_df = deduplicate_by_id(documents, "doc_id", "text", "source").select(
        "doc_id",
        col("source").cast("string"),
        encode_ids(vocabulary, "text", end_id, width).alias("ids"),
    )
    return tokenized_df.withColumn(
        "doc_tokens", expr(f"length(ids) DIV {width.itemsize}")
    )


def _build_queues(
    tokenized_df: DataFrame, proportions: Mapping[str | None, float] | None, grain: int
) -> dict[str | None, Queue]:
    """Return the non-empty queues, keyed by source, in the order they are exhausted."""
    source_sizes_df = (
        tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).dropna()
    )
    if proportions is None:
        token_counts = dict(
            source_sizes_df.orderBy(desc("tokens"), "source").take(MAX_DEDICATED_QUEUES)
        )
    else:
        token_counts = dict(
            source_sizes_df.filter(col("source").isin(list(proportions))).collect()
        )
    total_tokens = tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0
    if other_tokens := total_tokens - sum(token_counts.values()):
        token_counts[None] = other_tokens

    shares = proportions or token_counts
    queues = {
        source: Queue(
            count, max(round(_PARTS * shares.get(source, 0) / sum(shares.values())), 1)
        )
        for source, count in token_counts.items()
    }

    def exhaustion_sort_key(source: str | None) -> tuple:
        count, weight = queues[source]
        return Fraction(-(count // -grain), weight), source is None, source

    return {
        source: queues[source] for source in sorted(queues, key=exhaustion_sort_key)
    }


def _queue_number(sources: list[str | None]) -> Column:
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return when(position > 0, position - 1).otherwise(
        sources.index(None) if None in sources else 0
    )


def _with_positions(queued_df: DataFrame) -> DataFrame:
    """Add `position`, the document's token offset within its queue, in hash order.

    Each queue is split into more hash buckets than there are shuffle partitions, so no single task
    has to process a whole queue.
    """
    bucket_bits = (4 * shuffle_partitions(queued_df)).bit_length()
    doc_hash = xxhash64("doc_id")
    queued_df = queued_df.withColumn("stretch", shiftright(doc_hash, 64 - bucket_bits))

    def sum_preceding(
        column: str, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - col(column)

    bucket_offsets_df = (
        queued_df.groupBy("queue", "stretch")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            "queue",
            "stretch",
            sum_preceding("tokens", ["queue"], "stretch").alias("position"),
        )
    )
    offset_in_bucket = sum_preceding(
        "doc_tokens", ["queue", "stretch"], doc_hash, "doc_id"
    )
    joined_df = queued_df.join(
        bucket_offsets_df.hint("shuffle_hash"), ["queue", "stretch"]
    )
    return joined_df.withColumn("position", col("position") + offset_in_bucket)


def _split_batch_into_pieces(
    schedule: Schedule, width: np.dtype, batch: pa.RecordBatch
) -> Iterator[tuple]:
    queue_indices = batch["queue"].to_numpy()
    for queue_index in np.unique(queue_indices):
        queue_batch = batch.filter(queue_indices == queue_index)
        for chunk in text_chunks(queue_batch["ids"]):
            yield _split_at_turn_boundaries(
                schedule, queue_index, width, queue_batch[chunk]
            )


def _split_at_turn_boundaries(
    schedule: Schedule, queue_index: int, width: np.dtype, documents: pa.RecordBatch
) -> tuple:
    """Split one queue's documents into pieces at its round-robin turn boundaries."""
    doc_starts = documents["position"].to_numpy()
    doc_ends = doc_starts + documents["doc_tokens"].to_numpy()
    first_round = schedule.round_of(queue_index, doc_starts)
    round_counts = schedule.round_of(queue_index, doc_ends - 1) - first_round + 1
    doc_indices = sequence_indices(round_counts)
    rounds = concat_ranges(first_round, round_counts)

    turn_starts, turn_ends, turn_offsets = schedule.turns(queue_index, rounds)
    piece_starts = np.maximum(turn_starts, doc_starts[doc_indices])
    lengths = np.minimum(turn_ends, doc_ends[doc_indices]) - piece_starts
    non_empty = lengths > 0
    piece_columns = (
        piece_starts - doc_starts[doc_indices],
        lengths,
        rounds,
        turn_offsets + piece_starts - turn_starts,
    )
    ids = to_byte_buffer(documents["ids"])[0].view(width).astype(TOKEN_ID_DTYPE)
    return (
        *documents.select(["doc_id", "source", "doc_tokens"])
        .take(doc_indices[non_empty])
        .columns,
        *(column[non_empty] for column in piece_columns),
        to_binary_array(ids, lengths_to_offsets(lengths[non_empty])),
    )
