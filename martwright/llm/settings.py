"""Settings shared by the reports and the corpus pipeline. Operators take them as arguments."""

# Allow/block rules by host and path prefix.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

SHARDS = 8

# The quality model uses the log2 bucket of a document's recorded size as a feature. Source and
# language are excluded so that it cannot learn to reject an entire source or language.
QUALITY_METADATA = ("floor(log2(coalesce(n_chars, length(text))))",)
MIN_QUALITY = 0.3

# The same vocabulary in two file formats, and the end-of-document token id used for packing.
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
