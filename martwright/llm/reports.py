"""Reports that run each operator on a full corpus folder and return compact, comparable results.

A corpus folder holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url). Texts and
token ids are reported as digests, and models are evaluated on held-out rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from martwright.llm import bpe
from martwright.llm.embeddings import near_duplicate_vectors
from martwright.llm.jaccard import near_duplicate_texts
from martwright.llm.language import fit_language_model
from martwright.llm.packing import pack_documents
from martwright.llm.quality import fit_quality_model
from martwright.llm.settings import (
    END_ID,
    MIN_QUALITY,
    QUALITY_METADATA,
    RANK_FILE,
    SHARDS,
    TOKENIZER_FILE,
    URL_RULES,
)
from martwright.llm.sharding import assign_shards
from martwright.llm.substrings import remove_repeats
from martwright.llm.tables import read_documents, read_table
from martwright.llm.url_filter import apply_url_rules
from martwright.llm.vocabulary import VocabularyFile


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    rules_df = spark.createDataFrame(
        list(URL_RULES.items()), "rule string, verdict string"
    )
    pages_df = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, rules_df).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, co-locating identical texts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    digests_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text_bytes).alias("digest"),
    )
    sharded_df = assign_shards(digests_df, SHARDS, key="digest")
    return sharded_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = _assign_fold(4) == 2
    model = fit_language_model(read_table(spark, folder, "documents").filter(~held_out))
    predictions_df = read_documents(spark, folder).select(
        "doc_id", model.identify().alias("language")
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.margin",
        "language.accepted",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated_df = remove_repeats(read_documents(spark, folder))
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label by cosine similarity, and keep one per group."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), within="label"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    held_out = _assign_fold(5) == 0
    train_labels_df = read_table(spark, folder, "labels").filter(~held_out)
    documents_df = read_documents(spark, folder)
    model = fit_quality_model(documents_df, train_labels_df, QUALITY_METADATA)
    scored_df = documents_df.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by word 5-gram overlap, and keep one per group."""
    return near_duplicate_texts(read_documents(spark, folder))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = VocabularyFile.read(spark, RANK_FILE, tokenizers)
    encoded_df = bpe.encode_documents(read_documents(spark, folder), vocabulary)
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(vocabulary, "ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences that each match the corpus's source proportions."""
    vocabulary = VocabularyFile.read(spark, TOKENIZER_FILE, tokenizers)
    return pack_documents(read_documents(spark, folder), vocabulary, END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
