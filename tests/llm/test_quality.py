import zlib
from itertools import combinations

import numpy as np
import pytest

from martwright.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from martwright.llm.quality import fit_quality_model
from martwright.llm.reports import quality_scores
from tests.llm.corpus import (
    documents,
    make_edge_case_tables,
    generate_text,
    table,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

ROWS = SparseRows(
    np.array([0, 2, 3, 1]), np.array([0.5, -1.0, 2.0, 1.5]), np.array([0, 3, 4])
)
PARAMETERS = np.random.default_rng(0).normal(size=(4, 5))
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_score_matches_pairwise_sum():
    entries = list(zip(ROWS.features[:3], ROWS.values[:3]))
    logit = sum(PARAMETERS[0, i] * x for i, x in entries) + sum(
        PARAMETERS[1:, i] @ PARAMETERS[1:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    expected = 1 / (1 + np.exp([-logit, -1.5 * PARAMETERS[0, 1]]))
    assert FactorizationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    def log_loss(parameters):
        positive_prob, negative_prob = FactorizationMachine(parameters).probabilities(
            ROWS
        )
        return -(np.log(positive_prob) + np.log(1 - negative_prob)) / 2

    steps = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (log_loss(PARAMETERS + step) - log_loss(PARAMETERS - step)) / 2e-6
        for step in steps
    ]
    gradient = FactorizationMachine(PARAMETERS).gradient(ROWS, np.array([1, 0]))
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-5)


def test_factorization_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = fit_factorization_machine(rows, xor_labels, np.zeros(4), rank=2, steps=500)
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.05)


def test_predicts_labels_of_held_out_documents(spark, corpus):
    labels = {row["doc_id"]: row["quality"] for row in table(corpus, "labels")}
    scored_rows = collect_sorted_rows(quality_scores(spark, corpus))
    correct_by_label = {0: [], 1: [], None: []}
    assert [row[0] for row in scored_rows] == sorted(
        row["doc_id"] for row in table(corpus)
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        if held_out:
            correct_by_label[labels.get(doc_id)].append(predicted == labels.get(doc_id))
    assert all(
        sum(correct_by_label[label]) >= 0.9 * len(correct_by_label[label])
        for label in (0, 1)
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    tables = make_edge_case_tables()
    tables["labels"] = [
        (doc_id, 0 if zlib.crc32(b"%d" % doc_id) % 5 == 0 else quality)
        for doc_id, quality in reversed(tables["labels"])
    ]
    relabeled_corpus = write_corpus(tmp_path, **tables)
    assert collect_sorted_rows(
        quality_scores(spark, relabeled_corpus)
    ) == collect_sorted_rows(quality_scores(spark, odd_corpus))


def test_model_uses_metadata_and_scores_duplicate_rows_equally(spark):
    rows = [
        (n, generate_text(n // 2, 40), "forum" if n % 2 else None) for n in range(200)
    ]
    docs_df = spark.createDataFrame(rows * 2, "doc_id bigint, text string, site string")
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(150)] * 2, LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, metadata=["site"], sample_size=100)
    scores = set(collect_sorted_rows(docs_df.select("doc_id", model.score())))
    assert len(scores) == 200 and all(
        round(score) == doc_id % 2 for doc_id, score in scores
    )


def test_score_is_one_half_without_usable_labels(spark):
    docs_df = documents(spark, [None, "", "some words"])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([(0, None), (99, 1)], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(docs_df.select(model.score())) == [(0.5,)] * 3
