"""Text normalization and tokenization for matching. The results are never stored."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    translate,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase A-Z, leaving non-ASCII letters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text gives an empty array."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)
