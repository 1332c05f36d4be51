import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.runtime import text_chunks
from martwright.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \t\r\x0b\x1c\xa0", max_size=40), min_size=1
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert [
        bytes(actual.data[start:end]).decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == all_words
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_hash_depends_on_every_byte_of_a_long_word():
    variants = ["a" * n + "b" + "a" * (99 - n) for n in range(100)]
    assert len(set(Words(pa.array(variants)).hashes)) == 100


@given(TEXTS)
@settings(deadline=None)
def test_chunks_cover_each_text_exactly_once(texts):
    chunks = text_chunks(pa.array(texts, pa.string()), size=150)
    assert [text for chunk in chunks for text in texts[chunk]] == texts
