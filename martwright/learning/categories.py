"""Predict each product's category from its text and attributes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    transform,
    when,
)

from martwright.functions.text import tokenize_words
from martwright.reports.joins import join_products_with_categories
from martwright.sources.catalog import open_tables

_TEXT_COLUMNS = ("product_name", "description", "material")
# Terms are hashed, so the model's size does not depend on the vocabulary.
_HASH_BUCKETS = 2**16
# Most buckets are empty, so the default add-one smoothing would outweigh the observed counts.
_SMOOTHING = 0.05


def predict_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Train a naive Bayes classifier and predict a category for every product.

    `split` is `unlabelled` for products without a category, `test` for ids divisible by five, and
    `train` for the rest. The model is fitted on `train` rows only, so the `test` rows estimate how
    accurate the predictions for unlabelled products are.
    """
    split = (
        when(col("category_name").isNull(), "unlabelled")
        .when(col("product_id") % 5 == 0, "test")
        .otherwise("train")
    )
    tables = open_tables(spark, folder)
    products = join_products_with_categories(
        tables, "category_name", "price", *_TEXT_COLUMNS, how="left"
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    products = hasher.transform(
        products.withColumns({"split": split, "terms": _terms()})
    )
    output_columns = ["product_id", "split", "category_name", "predicted_category"]

    train_df = products.filter("split = 'train'")
    indexer = StringIndexer(
        inputCol="category_name", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    labels = list(indexer.labels)
    if len(labels) < 2:
        constant_prediction = lit(labels[0] if labels else None).cast("string")
        return products.withColumn("predicted_category", constant_prediction).select(
            *output_columns
        )

    model = NaiveBayes(smoothing=_SMOOTHING).fit(indexer.transform(train_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=labels
    )
    return label_converter.transform(model.transform(products)).select(*output_columns)


def _terms() -> Column:
    """Build the feature terms: each word prefixed with its column name, plus a price bucket."""

    def tokenize_with_prefix(column_name: str) -> Column:
        return transform(
            tokenize_words(column_name),
            lambda word: concat(lit(f"{column_name}:"), word),
        )

    price_bucket = concat_ws(":", lit("price"), floor(2 * log2(F.abs("price") + 1)))
    return concat(*map(tokenize_with_prefix, _TEXT_COLUMNS), array(price_bucket))
