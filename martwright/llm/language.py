"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of plain text in that language. A text is
compressed with every dictionary and assigned the language with the smallest compressed size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from martwright.llm.arrays import to_byte_buffer, sequence_indices, concat_ranges
from martwright.llm.runtime import apply_text_udf, to_struct_array

UNDETERMINED = "und"
# Compress in independent blocks, or a long text would match itself rather than the dictionary.
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 5
_MIN_MATCH_LENGTH = 4
# Zstandard leaves a block uncompressed unless compression saves several bytes. This padding
# guarantees that saving, so even one matched word in a very short text affects the output size.
_TAIL_PADDING = " " * 32
# The margin that corresponds to a score of 0.5.
_HALF_CONFIDENCE_MARGIN = 0.03
# Hash slots per requested sample; enough that rare languages lose few texts to collisions.
_SLOTS_PER_SAMPLE = 4


@dataclass(frozen=True)
class LanguageModel:
    """Lowercase UTF-8 sample text for each language, with the most frequent language first."""

    dictionaries: Mapping[str, bytes]

    def identify(
        self, text: Column | str = "text", min_margin: float = 0.005
    ) -> Column:
        """Classify each full text, returning a struct of `lang`, `margin`, `score` and `accepted`.

        `margin` is the fraction of bytes the best dictionary saves over the second best, and
        `score` increases with it from 0 towards 1. `accepted` is true if the margin is at least
        `min_margin`. Ties resolve to the most frequent language, with a margin of 0. A
        single-language model gives a margin of 1. Texts that are null or have no letters are
        labelled `und` with a margin of 0 and are not accepted, as are all texts if the model is
        empty.
        """

        def identify_batch(texts: pa.Array) -> pa.Array:
            lang, margin = self._classify(texts)
            return to_struct_array(
                lang=lang.fill_null(UNDETERMINED),
                margin=margin,
                score=margin / (margin + _HALF_CONFIDENCE_MARGIN),
                accepted=pc.and_(lang.is_valid(), margin >= min_margin),
            )

        return apply_text_udf(
            identify_batch,
            "lang string, margin double, score double, accepted boolean",
            text,
        )

    def _classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        languages = list(self.dictionaries)
        if not languages:
            return pa.nulls(len(texts), pa.string()), np.zeros(len(texts))
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(" ", lowercased, _TAIL_PADDING, "")
        )
        block_counts = -(np.diff(offsets) // -_BLOCK_BYTES)
        text_indices = sequence_indices(block_counts)
        starts = offsets[text_indices] + _BLOCK_BYTES * concat_ranges(0, block_counts)
        ends = np.minimum(starts + _BLOCK_BYTES, offsets[text_indices + 1])
        blocks = [data[start:end] for start, end in zip(starts, ends)]

        compressed_sizes = np.full((len(languages) + 1, len(texts)), np.inf)
        for i, language in enumerate(languages):
            compress = _build_compressor(self.dictionaries[language]).compress
            compressed_sizes[i] = np.bincount(
                text_indices, [len(compress(block)) for block in blocks], len(texts)
            )
        best_size, second_best_size = np.sort(compressed_sizes, axis=0)[:2]
        has_no_letters = ~np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        lang = pa.array(languages).take(
            pa.array(compressed_sizes.argmin(axis=0), mask=has_no_letters)
        )
        return lang, np.where(has_no_letters, 0.0, 1 - best_size / second_best_size)


def fit_language_model(
    labelled_texts: DataFrame,
    sample_size: int = 256,
    excerpt_chars: int = 384,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and a `text` containing at least one letter.

    Each dictionary holds excerpts from up to `sample_size` texts, using the middle `excerpt_chars`
    characters to avoid headers and footers. Sampling is by text hash, so it is independent of row
    order and ids, and duplicates are sampled once. The hash also assigns texts to slots that keep
    one text each, so a frequent language is never collected in a single task. If no rows qualify,
    the model is empty.

    Raises:
        ValueError: if there are more than `max_languages` languages. Each language adds a
            compression pass over every text.
    """
    excerpt_start = (
        greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    )
    excerpts_df = labelled_texts.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        xxhash64("text").alias("draw"),
        make_valid_utf8(substr("text", excerpt_start, lit(excerpt_chars))).alias(
            "excerpt"
        ),
    )
    sampled_excerpts = F.slice(sort_array(collect_list("drawn")), 1, sample_size)[
        "excerpt"
    ]
    samples = (
        excerpts_df.groupBy("lang", pmod("draw", lit(_SLOTS_PER_SAMPLE * sample_size)))
        .agg(F.min(struct("draw", "excerpt")).alias("drawn"), count("*").alias("texts"))
        .groupBy("lang")
        .agg(sampled_excerpts.alias("excerpts"), F.sum("texts").alias("texts"))
        .orderBy(desc("texts"), "lang")
        .select("lang", array_join(sort_array(array_distinct("excerpts")), " "))
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(f"lang has over {max_languages} distinct values")
    return LanguageModel(
        {lang: pc.utf8_lower(text).as_py().encode() for lang, text in samples}
    )


@lru_cache(maxsize=512)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH_LENGTH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
