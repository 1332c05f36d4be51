from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martwright.llm import bpe
from martwright.llm.arrays import to_byte_buffer
from martwright.llm.pretokenizer import piece_offsets
from martwright.llm.reports import token_round_trip
from martwright.llm.settings import RANK_FILE, TOKENIZER_FILE
from martwright.llm.vocabulary import VocabularyFile
from tests.llm.corpus import documents, generate_text, table
from tests.llm.tokenizer_libraries import PATTERN, read_tokenizer_file, library_encoder
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module", params=[RANK_FILE, TOKENIZER_FILE])
def coders(request):
    tokenizer = bpe.Coder(VocabularyFile(read_tokenizer_file(request.param)).parse())

    def encode(texts):
        token_ids, offsets = tokenizer.encode(pa.array(texts))
        return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]

    return encode, library_encoder(request.param)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'srelx1! \n", repeat=size)
    ]
    data, bounds = to_byte_buffer(pa.array(texts))
    joined = "".join(texts)
    pieces = [
        joined[start:end]
        for start, end in pairwise(piece_offsets(data, bounds).tolist())
    ]
    regex_split = regex.compile(PATTERN).findall
    assert pieces == [piece for text in texts for piece in regex_split(text)]


@given(
    st.lists(
        st.text() | st.text("'stmdrvelé 7²\n\xa0\x1c\u2028=", max_size=90), min_size=1
    )
)
@example(
    [
        "",
        "a" * 1001,
        " " * 300,
        "=" * 64,
        generate_text(1, 500).replace(" ", ""),
        "<|endoftext|>",
    ]
)
@settings(deadline=None)
def test_token_ids_match_reference_tokenizers(coders, texts):
    encode, reference_encode = coders
    assert encode(texts) == encode(texts) == [reference_encode(text) for text in texts]


def test_character_classes_match_reference_tokenizers_across_unicode_blocks(coders):
    encode, reference_encode = coders
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x33500, 7),
    ]
    texts = [f"{chr(code_point)}'s a{chr(code_point)}1" for code_point in code_points]
    assert encode(texts) == [reference_encode(text) for text in texts]


def test_full_cache_does_not_change_token_ids(coders, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 5)
    encode, reference_encode = coders
    assert all(
        encode([generate_text(seed, 30)]) == [reference_encode(generate_text(seed, 30))]
        for seed in range(4)
    )


def test_encode_decode_round_trip_preserves_documents(spark, corpus):
    expected = []
    for row in table(corpus):
        text = row["text"] or ""
        token_ids = np.array(library_encoder(RANK_FILE)(text), "<u4")
        digests = sha256(token_ids).hexdigest(), sha256(text.encode()).hexdigest()
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(token_round_trip(spark, corpus)) == sorted(expected)


def test_offsets_map_tokens_to_source_bytes(spark):
    vocabulary = VocabularyFile.read(spark, RANK_FILE)
    text = "Héllo 😀, it's  here"
    encoded_df = bpe.encode_documents(documents(spark, ["before", text], 1), vocabulary)
    tokens = max(encoded_df.collect())
    single_tokens = pa.array(
        [tokens.ids[4 * n : 4 * n + 4] for n in range(tokens.n_tokens)]
    )
    expected_bytes = [
        text.encode()[start:end] for start, end in pairwise([*tokens.offsets, None])
    ]
    assert bpe.coder_of(vocabulary).decode(single_tokens).to_pylist() == expected_bytes
    with pytest.raises((ValueError, IndexError)):
        bpe.coder_of(vocabulary).decode(pa.array([b"\xff\xff\xff\x00"]))


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        VocabularyFile(read_tokenizer_file("word_bpe_49k.json")).parse()
