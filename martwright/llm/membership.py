"""A cheap approximate membership filter to avoid shuffling unmatched wide rows in selective joins."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit

from martwright.llm.runtime import apply_arrow_udf

_BITS_PER_KEY = 32
# Caps the bitmap at 128 MB per executor. More keys than this would saturate the filter.
_MOST_BITS = 2**30


def might_contain(keys_df: DataFrame, key: str) -> Column:
    """Return a predicate testing whether the bigint column `key` may have a match in `keys_df`.

    Uses a single-hash Bloom filter of bounded size, with no false negatives and few false
    positives. Beyond the size limit, more keys only raise the false positive rate.
    """
    num_keys = keys_df.count()
    if num_keys > _MOST_BITS:
        return lit(True)
    num_words = min(num_keys * _BITS_PER_KEY, _MOST_BITS) // 64 + 1
    bit_index_sql = f"pmod(xxhash64(`{key}`), {64 * num_words})"
    word_index = expr(f"{bit_index_sql} DIV 64")
    mask = expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    nonzero_words = keys_df.groupBy(word_index).agg(bit_or(mask)).toArrow()
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def is_set(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(bitmap[word_indices.to_numpy()] & masks.to_numpy() != 0)

    return apply_arrow_udf(is_set, "boolean", word_index, mask)
