"""Reference tokenizer libraries whose token IDs the encoder must reproduce."""

import base64
import os
from functools import cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from martwright.llm.settings import RANK_FILE, TOKENIZER_FILE

# Pre-tokenization regex for the rank file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_tokenizer_file(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def library_encoder(name: str):
    """Return a function that encodes text to token IDs using `RANK_FILE` or `TOKENIZER_FILE`."""
    if name == RANK_FILE:
        lines = map(str.split, read_tokenizer_file(name).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding_kwargs = {
            "pat_str": PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding(name, **encoding_kwargs).encode_ordinary
    tokenizer = Tokenizer.from_str(read_tokenizer_file(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
