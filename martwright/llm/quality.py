"""Score document quality with a factorisation machine.

A document has three kinds of features: hashed words, structural statistics, and hashed metadata
values. The model captures pairwise feature interactions, so it can learn, for example, that few
distinct words are normal in a short text but a sign of spam in a long one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, pmod, xxhash64

from martwright.llm.arrays import (
    run_start_mask,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    sequence_indices,
)
from martwright.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from martwright.llm.runtime import apply_text_udf, to_struct_array
from martwright.llm.words import Words, ngram_hashes

WORD_BUCKETS = 2**12
_METADATA_BUCKETS = 2**8
# Word features are numerous and individually weak, so they get stronger regularisation.
_WORD_PENALTY, _OTHER_PENALTY = 1e-2, 1e-4

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorizationMachine
    metadata: Sequence[str] = ()

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a document is high quality, given its full text and metadata.

        Null text is scored as an empty string, and null metadata is treated as a regular category.
        Rows are scored independently, so duplicate rows get the same score.
        """

        def predict_probabilities(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(self.machine.probabilities(features(texts, metadata)))

        return apply_text_udf(
            predict_probabilities, "double", text, _metadata_features(self.metadata)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_size: int = 8192,
    rank: int = 8,
    steps: int = 500,
) -> QualityModel:
    """Train a quality model on the documents with a `quality` of 1 (good) or 0 in `labels`.

    Other labels, including null, are ignored, and conflicting labels resolve to 0. Rows are
    deduplicated by `doc_id`. With no labelled documents, the model scores every text 0.5.

    Args:
        metadata: SQL expressions over `documents`, such as column names, used as categorical
            features.
        sample_size: the maximum number of training documents, sampled by a hash of their id.
            Training runs in a single process, and features take at most 33 KB per document
            regardless of text length.
        rank: the number of latent factors per feature.
        steps: the number of training mini-batches.
    """
    labelled_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_df = labelled_df.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts_df = documents.select(
        "doc_id", "text", _metadata_features(metadata).alias("metadata")
    )
    feature_list = apply_text_udf(
        _extract_feature_lists,
        "array<struct<feature int, value float>>",
        "text",
        "metadata",
    )
    training_table = (
        texts_df.join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max(feature_list).alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )

    num_features = WORD_BUCKETS + _NUM_STATISTICS + _METADATA_BUCKETS * len(metadata)
    if not len(training_table):
        return QualityModel(
            FactorizationMachine(np.zeros((1 + rank, num_features))), metadata
        )
    entries, lengths = flatten_lists(training_table["entries"].combine_chunks())
    rows = SparseRows(
        *(field.to_numpy() for field in entries.flatten()), lengths_to_offsets(lengths)
    )
    penalties = np.where(
        np.arange(num_features) < WORD_BUCKETS, _WORD_PENALTY, _OTHER_PENALTY
    )
    machine = fit_factorization_machine(
        rows, training_table["quality"].to_numpy(), penalties, rank, steps
    )
    return QualityModel(machine, metadata)


def features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature rows: L2-normalised word buckets, then text statistics, then metadata."""
    words = Words(texts)
    word_rows, buckets, counts = _count_hashes(
        sequence_indices(words.counts), words.hashes % WORD_BUCKETS
    )
    statistics = _text_statistics(words)
    stat_rows, stat_indices = np.indices(statistics.shape).reshape(2, -1)
    categories, category_counts = flatten_lists(metadata)

    row_indices = np.concatenate(
        [word_rows, stat_rows, sequence_indices(category_counts)]
    )
    feature_indices = np.concatenate(
        [buckets, WORD_BUCKETS + stat_indices, categories.to_numpy()]
    )
    values = [
        np.sqrt(counts / words.counts[word_rows]),
        statistics.ravel(),
        np.ones(len(categories)),
    ]
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        feature_indices[order],
        np.concatenate(values)[order],
        lengths_to_offsets(np.bincount(row_indices)),
    )


def _text_statistics(words: Words) -> np.ndarray:
    """Return a bias term, two log-scaled lengths, and square-root-scaled ratios for each text."""
    num_texts = len(words.counts)
    divisor = np.maximum(words.counts, 1)
    text_indices = sequence_indices(words.counts)
    word_lengths = words.ends - words.starts

    def average_per_word(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, num_texts) / divisor

    word_rows, _, word_counts = _count_hashes(text_indices, words.hashes)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, word_rows, word_counts - 1)
    starts = words.gram_starts(3)
    trigram_rows, _, trigram_counts = _count_hashes(
        text_indices[starts], ngram_hashes(words.hashes, 3)[starts]
    )
    histograms = [
        np.bincount(words.data[start:end], minlength=256)
        for start, end in pairwise(words.bounds)
    ]
    ratios = [
        average_per_word(text_indices, word_lengths <= 3),
        average_per_word(text_indices, word_lengths > 24),
        average_per_word(word_rows, word_counts - 1),
        average_per_word(trigram_rows, trigram_counts - 1),
        max_repeats / divisor,
        histograms @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(words.bounds), 1)[:, None],
    ]
    log_lengths = [
        np.log1p(words.counts) / 8,
        np.log1p(average_per_word(text_indices, word_lengths)) / 2,
    ]
    return np.column_stack([np.ones(num_texts), *log_lengths, *map(np.sqrt, ratios)])


def _count_hashes(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashes per text, returning (text index, low 32 bits of the hash, count)."""
    keys = np.sort(text_indices << 32 | hashes.astype(np.uint32))
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def _metadata_features(metadata: Sequence[str]) -> Column:
    base_index = WORD_BUCKETS + _NUM_STATISTICS
    buckets = [
        base_index
        + _METADATA_BUCKETS * i
        + pmod(xxhash64(expr(sql)), lit(_METADATA_BUCKETS))
        for i, sql in enumerate(metadata)
    ]
    return array(*buckets).cast("array<int>")


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = features(texts, metadata)
    return to_list_array(
        to_struct_array(feature=rows.features, value=rows.values), rows.offsets
    )
