"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the corpus folder, which also holds the quality `labels`. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from martwright.llm.jaccard import near_duplicate_texts
from martwright.llm.language import fit_language_model
from martwright.llm.membership import might_contain
from martwright.llm.packing import pack_documents
from martwright.llm.quality import fit_quality_model
from martwright.llm.settings import (
    END_ID,
    MIN_QUALITY,
    QUALITY_METADATA,
    TOKENIZER_FILE,
)
from martwright.llm.substrings import cut_repeats, find_repeats
from martwright.llm.tables import deduplicate_by_id, read_documents, read_table
from martwright.llm.vocabulary import VocabularyFile
from martwright.sources.scratch import (
    materialize,
    release_scratch_folder,
    create_scratch_folder,
    short_lived_scratch,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages present in `lang`.

    A document's own `lang` may be null or wrong. Texts that are null or contain no letters are
    dropped. If no document has a `lang`, all are dropped. Duplicate rows get the same result.
    """
    return docs.filter(fit_language_model(docs).identify()["accepted"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on `labels` and keep documents scoring at least `MIN_QUALITY`.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels"), QUALITY_METADATA
    )
    return docs.filter(model.score() >= MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Texts that are null or contain no words are never grouped and are kept. Rows with a null id are
    dropped. Among rows that share an id, the one whose text sorts last is kept.
    """
    unique_df = _pack_rows_by_id(docs)
    duplicate_ids = (
        near_duplicate_texts(unique_df).filter(~col("kept")).select("doc_id")
    )
    maybe_duplicate = might_contain(duplicate_ids, "doc_id")
    false_positives = unique_df.filter(maybe_duplicate).join(
        duplicate_ids, "doc_id", "anti"
    )
    return unique_df.filter(~maybe_duplicate).union(false_positives).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear in an earlier document, and update `n_chars`.

    Documents with every word removed are dropped. Those with none removed, including null and empty
    texts, are unchanged. Null and duplicate ids are handled as in `keep_one_of_near_copies`.
    """
    unique_df = _pack_rows_by_id(docs).withColumn("row", col("row").dropFields("text"))
    trimmed_df = cut_repeats(unique_df, find_repeats(unique_df)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    overrides = {"text": col("text"), "n_chars": n_chars}
    return trimmed_df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents with `pack_documents`, adding a CRC-32 of each piece's ids."""
    pieces = pack_documents(docs, VocabularyFile.read(spark, TOKENIZER_FILE), END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _pack_rows_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by id into (doc_id, text, row), nesting all columns in `row` to avoid clashes."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return deduplicate_by_id(nested_df, "doc_id", "text", "row")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`.

    Each stage's output is materialized in the shared scratch folder, so losing an executor only
    recomputes work from one stage. The output is deleted as soon as the next stage completes.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with short_lived_scratch():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            release_scratch_folder(spark, previous_folder)
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="where to write the packed pieces; must not exist")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.corpus).write.parquet(arguments.out)
