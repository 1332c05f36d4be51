import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.fingerprints import (
    fingerprint,
    fingerprints_of,
    estimate_similarity,
    parse,
    phrase_signatures,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import collect_sorted_rows


@given(st.lists(st.text("ab\x00😀", max_size=60) | st.text(), min_size=1))
@settings(deadline=None)
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batch_fingerprints = fingerprints_of(pa.array(texts)).to_pylist()
    assert batch_fingerprints == [
        fingerprints_of(pa.array([text]))[0].as_py() for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


@given(st.text("abc", min_size=1, max_size=400) | st.text(min_size=1))
@settings(deadline=None)
def test_each_parse_level_covers_text_and_at_least_halves_phrase_count(text):
    levels = list(parse(pa.array([text])))
    assert levels[-1].places.tolist() == [0, len(text)]
    for child_level, parent_level in zip(levels, levels[1:]):
        assert 2 * len(parent_level.names) <= len(child_level.names)
        assert set(parent_level.places) <= set(child_level.places)


def test_interior_phrase_signatures_are_shift_invariant(spark):
    passage = generate_text(1, 1000).replace(" ", "")
    texts = [
        generate_text(n + 2, 99)[:n] + passage + generate_text(-n - 2, n)
        for n in range(30)
    ]
    phrases = collect_sorted_rows(
        phrase_signatures(documents(spark, [*texts, None, ""]), min_length=16)
    )

    interior = [set() for _ in texts]
    phrase_by_signature = {}
    for offset, start, length, signature in phrases:
        phrase = texts[offset][start : start + length]
        assert phrase_by_signature.setdefault(signature, phrase) == phrase
        if length < 64 and 1000 < start - offset < len(passage) - 1000:
            interior[offset].add((start - offset, signature))
    assert len(interior[0]) > 100 and all(
        signatures == interior[0] for signatures in interior
    )


def test_similarity_approximates_full_text_overlap(spark):
    text = generate_text(1, 8000)
    other_text = generate_text(2, 8000)
    split_points = np.linspace(0, len(text), 5).astype(int)
    pairs = [(text, other_text[:split] + text[split:]) for split in split_points]
    pairs += [
        (None, ""),
        ("a", "b"),
        ("", text),
        *((sample, sample) for sample in EDGE_CASE_TEXTS),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    scores = [
        score
        for (score,) in fingerprints_df.select(estimate_similarity("a", "b")).collect()
    ]
    assert np.allclose(scores[:5], [1, 3 / 5, 1 / 3, 1 / 7, 0], atol=0.13)
    assert scores[5:] == [1, 0, 0] + [1] * len(EDGE_CASE_TEXTS)
    assert max(len(row.a) for row in fingerprints_df.collect()) < 600
    assert documents(spark, []).select(fingerprint()).count() == 0
