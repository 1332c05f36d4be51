import pytest

from corpus_pipeline import STAGES, run
from martwright.llm.tables import read_table
from martwright.sources.scratch import materialize
from tests.llm.corpus import generate_text, table
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def staged(spark, odd_corpus):
    """Return the input, with every row duplicated, and each stage's output, keyed by name."""
    source_df = read_table(spark, odd_corpus, "documents")
    results = {"input": (docs_df := source_df.union(source_df))}
    for name, stage in STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, odd_corpus))
    return results


@pytest.fixture(scope="module")
def ids(odd_corpus):
    doc_ids = [row["doc_id"] for row in table(odd_corpus)]
    category_ranges = {
        "clean": (0, 90),
        "junk": (90, 120),
        "quoting": (120, 124),
        "copies": (124, 164),
    }
    return {
        category: doc_ids[start:end]
        for category, (start, end) in category_ranges.items()
    }


def texts(docs_df):
    return dict(collect_sorted_rows(docs_df, "doc_id", "text"))


def test_stages_preserve_schema_and_clean_documents(staged, ids):
    clean_rows = {
        row for row in collect_sorted_rows(staged["input"]) if row[0] in ids["clean"]
    }
    for name, _ in STAGES[:-1]:
        assert staged[name].dtypes == staged["input"].dtypes
        assert clean_rows <= set(collect_sorted_rows(staged[name]))


def test_filters_unknown_language_then_low_quality_texts(staged, ids):
    assert not {None, "", "12 345"} & set(texts(staged["language"]).values())
    assert set(ids["junk"]) & set(texts(staged["language"]))
    assert not set(ids["junk"]) & set(texts(staged["quality"]))


def test_keeps_first_document_of_each_near_duplicate_group(staged, ids):
    duplicate_ids = {doc_id for n, doc_id in enumerate(ids["copies"]) if n % 4 < 3}
    assert duplicate_ids <= set(texts(staged["quality"]))
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(staged["near_duplicates"], "doc_id")
        if doc_id in duplicate_ids
    ]
    assert retained_ids == ids["copies"][:1]


def test_keeps_repeated_passage_in_first_document_only(staged, ids):
    rows = collect_sorted_rows(staged["repeated_passages"], "doc_id", "text", "n_chars")
    quoting_rows = [
        (text, n_chars) for doc_id, text, n_chars in rows if doc_id in ids["quoting"]
    ]
    assert generate_text(900, 60) in quoting_rows[0][0]
    expected_texts = [
        f"{generate_text(n, 70)}\n{generate_text(-n, 9)}" for n in range(201, 204)
    ]
    assert quoting_rows[1:] == [(text, len(text)) for text in expected_texts]


def test_pipeline_packs_exactly_the_retained_documents(spark, staged, odd_corpus):
    pieces = collect_sorted_rows(run(spark, odd_corpus))
    assert {piece[0] for piece in pieces} >= {
        row["doc_id"] for row in table(odd_corpus)[:90]
    }
    packed_ids = set(collect_sorted_rows(staged["packing"], "doc_id"))
    assert packed_ids == set(collect_sorted_rows(staged["repeated_passages"], "doc_id"))


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert run(spark, empty_corpus).count() == 0
