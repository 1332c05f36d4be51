"""Byte-level BPE vocabularies, read from a `.tiktoken` rank file or a tokenizer `.json` file."""

import base64
import json
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

from martwright.sources.filesystem import Location


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their merge rules.

    Attributes:
        tokens: maps each token id to its bytes.
        merges: maps each mergeable pair of ids to (rank, merged id). Lower ranks are merged first.
        whole: pieces that are encoded as a single token, bypassing the merge rules.
    """

    tokens: dict[int, bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    whole: dict[bytes, int]


@dataclass(frozen=True)
class VocabularyFile:
    """The unparsed text of a vocabulary file (a few megabytes at most), as sent to executors."""

    text: str

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "VocabularyFile":
        """Read the file from any folder Spark can access, by default the local `TOKENIZER_DIR`."""
        folder = folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls(Location(spark, f"{folder}/{name}").read_text())

    def parse(self) -> Vocabulary:
        is_json = self.text.lstrip().startswith("{")
        return (
            _from_merge_list(json.loads(self.text))
            if is_json
            else _from_ranks(self.text)
        )


def _from_ranks(text: str) -> Vocabulary:
    """Parse a rank file. Two tokens merge if they concatenate to a third, whose id is the rank."""
    fields = text.split()
    ids = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    merges = {
        (ids[token[:split_idx]], ids[token[split_idx:]]): (rank, rank)
        for token, rank in ids.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ids and token[split_idx:] in ids
    }
    return Vocabulary({rank: token for token, rank in ids.items()}, merges, whole=ids)


def _from_merge_list(tokenizer: dict) -> Vocabulary:
    """Parse a tokenizer JSON config, in which only the listed pairs merge, in list order.

    Special tokens are never produced.
    """
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_byte_level = (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
    unsupported_options = (
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(not added_token["special"] for added_token in tokenizer["added_tokens"]),
    )
    if not is_byte_level or any(unsupported_options):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    # These files encode printable Latin-1 bytes as themselves and the rest as U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    ids = model["vocab"]
    tokens = {
        ids[token]: token.translate(unicode_to_byte).encode("latin-1") for token in ids
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    whole_tokens = (
        {token: token_id for token_id, token in tokens.items()}
        if model.get("ignore_merges")
        else {}
    )
    return Vocabulary(tokens, merges, whole_tokens)
