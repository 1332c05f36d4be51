import math

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.embeddings import StableHashing, near_duplicate_vectors
from martwright.llm.forest import LSHForest
from martwright.llm.jaccard import near_duplicate_texts
from martwright.llm.reports import embedding_groups, near_copy_groups
from martwright.llm.tables import read_table
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    run_reference_sql,
    generate_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("report", [near_copy_groups, embedding_groups])
def test_groups_match_all_pairs_reference(spark, corpus, report):
    assert collect_sorted_rows(report(spark, corpus)) == run_reference_sql(
        report, corpus
    )


def test_large_cluster_split_into_small_cells_keeps_all_edges(spark, tmp_path):
    chain_words = generate_words(2, 400)
    unique_words = [f"w{n}" for n in range(14)]
    texts = [
        apply_random_edits(generate_text(1, 120), n % 150, 1 + n % 3)
        for n in range(200)
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)
    ]
    at_threshold, below_threshold = (
        " ".join(unique_words[:count]) for count in (12, 10)
    )
    rows = list(
        enumerate([*texts, " ".join(unique_words), at_threshold, below_threshold])
    )
    folder = write_corpus(tmp_path, documents=rows)

    docs_df = read_table(spark, folder, "documents")
    actual = collect_sorted_rows(
        near_duplicate_texts(docs_df.union(docs_df), cell_bytes=8000)
    )
    assert actual == run_reference_sql(near_copy_groups, folder)
    assert actual[230] == (230, 1, 200, False)
    assert actual[231:] == [
        (231, 1, 231, True),
        (232, 1, 231, False),
        (233, 0, 233, True),
    ]


def test_vector_grouping_is_scale_invariant_and_transitive(spark):
    threshold_angle = math.acos(0.98)
    angles = [0.999 * threshold_angle * n for n in range(20)] + [
        -1.001 * threshold_angle
    ]
    scales = [10.0 ** (15 * n - 160) for n in range(21)]
    rows = [
        (n, [r * math.cos(a), r * math.sin(a)])
        for n, (a, r) in enumerate(zip(angles, scales))
    ]
    vectors_df = spark.createDataFrame(
        [*rows, rows[3], (None, rows[0][1])], ["vec_id", "embedding"]
    )
    interior_rows = [(n, 2, 0, False) for n in range(1, 19)]
    expected = [(0, 1, 0, True), *interior_rows, (19, 1, 0, False), (20, 0, 20, True)]
    assert (
        collect_sorted_rows(near_duplicate_vectors(vectors_df, cell_bytes=40))
        == expected
    )


@pytest.mark.parametrize("recall", [0.9, 0.99999])
def test_vector_collision_rate_at_threshold_meets_target_recall(recall):
    count = 2000
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(count, 64, 2)))[0]
    vectors = np.concatenate([planes @ [1, 0], planes @ [0.98, 0.199], planes @ [0, 1]])
    content = pa.array([{"scope": 0, "embedding": vector} for vector in vectors])
    batch = pa.record_batch({"item": np.arange(len(vectors)), "content": content})
    hashed = StableHashing.tuned(0.98, recall, count).buckets(batch)
    base, near, far = np.concatenate([buckets for buckets, _ in hashed]).reshape(
        3, count, -1
    )
    assert (base == near).any(axis=1).mean() >= recall - 3 * math.sqrt(
        (1 - recall) / count
    )
    assert (base == far).any(axis=1).mean() < 0.002


def test_prefix_collision_rate_is_similarity_raised_to_depth():
    unions = np.random.default_rng(2).integers(2**64, size=(500, 100), dtype=np.uint64)
    sets = np.concatenate([unions[:, :90], unions[:, 10:]])
    paths = LSHForest().paths(sets.ravel(), np.full(1000, 90)).flatten().to_pylist()
    for depth in (4, 6, 8):
        prefixes = np.array([hash(path[: 1 + 2 * depth]) for path in paths]).reshape(
            2, -1
        )
        assert (prefixes[0] == prefixes[1]).mean() == pytest.approx(
            0.8**depth, abs=0.015
        )


def test_shortens_prefixes_to_target_recall_with_skewed_trees_last():
    def compute_recall(depths):
        return 1 - math.prod(1 - 0.8**depth for depth in depths)

    assert LSHForest().shorten({}, 0.8, 0.99) == [8] * 32
    nodes = [(tree, depth) for tree in (0, 1) for depth in range(4, 8 - tree)]
    balanced = LSHForest().shorten(dict.fromkeys(nodes, 900), 0.8, 0.99999)
    skewed = LSHForest().shorten(dict.fromkeys(nodes, 10**7), 0.8, 0.99999)
    assert set(balanced) == {5, 6} and skewed[:2] == [8, 7]
    assert all(
        0.99999 <= compute_recall(depths) < 0.999992 for depths in (balanced, skewed)
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForest().shorten({}, 0.3, 0.99)
