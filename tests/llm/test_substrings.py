import random

import pytest

from martwright.llm.reports import repeated_passages
from martwright.llm.substrings import remove_repeats
from tests.llm.corpus import documents, generate_text, run_reference_sql
from tests.support.compare import collect_sorted_rows


def brute_force_deduplicate(texts, window_size):
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        windows = {
            n: tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        }
        duplicate_positions = {
            n + k
            for n, window in windows.items()
            if window in seen
            for k in range(window_size)
        }
        deduplicated.append(
            [word for n, word in enumerate(words) if n not in duplicate_positions]
        )
        seen.update(windows.values())
    return deduplicated


def test_removed_words_match_reference_sql(spark, corpus):
    assert collect_sorted_rows(repeated_passages(spark, corpus)) == run_reference_sql(
        repeated_passages, corpus
    )


@pytest.mark.parametrize(
    "alphabet, min_words, seed_words", [("ab", 13, 3), ("abcdef", 4, 4)]
)
def test_finds_all_repeats_when_every_anchor_is_shared(
    spark, without_broadcasts, alphabet, min_words, seed_words
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(60)]
    deduplicated_df = remove_repeats(documents(spark, texts), min_words, seed_words)
    actual = [
        text.split()
        for _, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert actual == brute_force_deduplicate(texts, min_words)


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    twelve_words = generate_text(1, 12)
    long_passage = generate_text(2, 200)
    rows = [
        (1, f"{twelve_words} end {long_passage} {long_passage}"),
        (2, f"start {twelve_words} other"),
        (3, f"first\n\n{twelve_words}\tend  middle {long_passage}"),
        (3, f"first\n\n{twelve_words}\tend  middle {long_passage}"),
        (3, "a lesser text under the same id"),
        (None, long_passage),
        (4, None),
    ]
    deduplicated_df = remove_repeats(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, rows[0][1], 413, 0, []),
        (2, rows[1][1], 14, 0, []),
        (3, "first\n\nmiddle ", 215, 213, [(1, 14), (15, 215)]),
        (4, None, 0, 0, []),
    ]
