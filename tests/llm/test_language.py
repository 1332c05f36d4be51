import zlib

import pytest

from martwright.llm.language import LanguageModel, fit_language_model
from martwright.llm.reports import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_tables,
    generate_text,
    table,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

MODEL = LanguageModel(
    {lang: generate_text(0, 5000, lang).encode() for lang in SYLLABLES}
)


def classify_texts(spark, model, texts, **options):
    rows = documents(spark, texts).select("doc_id", model.identify(**options)).collect()
    return [prediction for _, prediction in sorted(rows)]


def test_predicts_language_of_held_out_documents(spark, corpus):
    docs_by_id = {row["doc_id"]: row for row in table(corpus)}
    predictions = document_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    is_correct = []
    for doc_id, held_out, lang, score, *_ in predictions:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2) and 0 <= score <= 1
        assert (lang == "und") == (
            not any(map(str.isalpha, docs_by_id[doc_id]["text"] or ""))
        )
        if held_out and docs_by_id[doc_id]["lang"]:
            is_correct.append(lang == docs_by_id[doc_id]["lang"])
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    relabelled = [
        (doc_id, text, "zz" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang, *rest)
        for doc_id, text, lang, *rest in reversed(make_edge_case_tables()["documents"])
    ]
    relabelled_corpus = write_corpus(tmp_path, documents=relabelled)
    before, after = (
        collect_sorted_rows(document_languages(spark, path))
        for path in (odd_corpus, relabelled_corpus)
    )
    assert after == before


def test_prediction_uses_full_text_and_ignores_case(spark):
    texts = [
        f"{generate_text(1, 400, 'aa')} {generate_text(2, 9000, 'bb')}",
        generate_text(3, 30, "cc").upper(),
    ]
    predictions = classify_texts(spark, MODEL, texts)
    assert [(pred.lang, pred.accepted) for pred in predictions] == [
        ("bb", True),
        ("cc", True),
    ]


def test_rejects_low_margin_predictions(spark):
    unknown_lang_text = "".join(chr(0x4E00 + n * n % 997) for n in range(900))
    unknown, known = classify_texts(
        spark, MODEL, [unknown_lang_text, generate_text(4, 200)]
    )
    assert unknown.lang in SYLLABLES and not unknown.accepted
    assert known.accepted and unknown.score < 0.2 < 0.5 < known.score
    assert not classify_texts(spark, MODEL, [generate_text(4, 200)], min_margin=0.99)[
        0
    ].accepted


def test_handles_ties_single_language_and_empty_model(spark):
    dictionary = MODEL.dictionaries["aa"]
    texts = [generate_text(5, 50)]
    tie = classify_texts(
        spark, LanguageModel({"y": dictionary, "x": dictionary}), texts
    )[0]
    assert (tie.lang, tie.margin, tie.accepted) == ("y", 0, False)
    single = classify_texts(spark, LanguageModel({"x": dictionary}), texts)[0]
    assert (single.lang, single.margin, single.accepted) == ("x", 1, True)
    assert classify_texts(spark, LanguageModel({}), texts) == [("und", 0, 0, False)]


def test_dictionary_sampling_ignores_duplicate_texts(spark):
    def fit_dictionary(copies):
        rows = [(f"word{i}", "aa") for i in range(100)] * copies
        labelled_df = spark.createDataFrame(rows, ["text", "lang"])
        return fit_language_model(labelled_df, sample_size=8).dictionaries["aa"]

    baseline = fit_dictionary(copies=1)
    assert len(set(baseline.split())) == 8
    assert fit_dictionary(copies=20) == baseline


def test_fit_raises_when_max_languages_exceeded(spark):
    labelled_df = spark.createDataFrame(
        [("word", lang) for lang in "abc"], ["text", "lang"]
    )
    with pytest.raises(ValueError, match="over 2"):
        fit_language_model(labelled_df, max_languages=2)
