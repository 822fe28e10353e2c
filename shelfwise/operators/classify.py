"""Predicting a missing category from a book's title and description.

A Spark ML pipeline (tokenise, hashed term frequencies, IDF, multinomial
naive Bayes): training is a handful of distributed aggregations, and the
label set is whatever single categories the catalogue holds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_text(books: DataFrame) -> DataFrame:
    return books.withColumn("_text", F.concat_ws(" ", F.col("book_title"), F.col("book_description")))


def labelled(books: DataFrame) -> DataFrame:
    """Books with one known category; the category text is the label."""
    return _with_text(books).where((F.col("categories") != "NA") & ~F.col("categories").contains(", ")) \
        .withColumn("_label", F.col("categories"))


def pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Model size is labels x features doubles; 2^16 hashed terms keep the
    broadcast model small while leaving collisions rare."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features"),
        StringIndexer(inputCol="_label", outputCol="_label_idx", handleInvalid="error"),
        NaiveBayes(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred",
                   modelType="multinomial", smoothing=1.0),
    ])


def _decoded(model, df: DataFrame) -> DataFrame:
    labels = model.stages[3].labels
    return IndexToString(inputCol="_pred", outputCol="predicted_category", labels=labels) \
        .transform(model.transform(df))


def held_out_accuracy(books: DataFrame, seed: int = 7) -> DataFrame:
    """Train on a random four fifths of the labelled books and score the rest.

    One row: test size, accuracy, and the share of the most common label
    in the test fifth (the accuracy of always guessing it).
    """
    data = labelled(books)
    train, test = data.randomSplit([0.8, 0.2], seed)
    model = pipeline().fit(train)
    scored = _decoded(model, test)
    majority = test.groupBy("_label").count().agg(F.max("count")).scalar()
    acc = scored.agg(F.count(F.lit(1)).alias("test_books"),
                     F.avg((F.col("predicted_category") == F.col("_label")).cast("double")).alias("accuracy"))
    return acc.select("test_books", "accuracy", (majority / F.col("test_books")).alias("majority_share"))


def infer_missing_categories(books: DataFrame) -> DataFrame:
    """Predicted category for every book whose category is 'NA'."""
    model = pipeline().fit(labelled(books))
    missing = _with_text(books).where(F.col("categories") == "NA")
    return _decoded(model, missing).select("book_id", "predicted_category")
