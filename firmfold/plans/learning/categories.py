"""Impute missing map listing categories with a model trained on other listings' names and text."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat_ws,
    count,
    desc,
    lit,
    lower,
    regexp_extract_all,
    trim,
    when,
)

from firmfold.functions.text import or_empty
from firmfold.operators.frames import repartition_small_scan
from firmfold.sources.catalog import MAP
from firmfold.sources.sinks import write_report
from firmfold.sources.tables import read_table
from firmfold.workspace import checkpoint, make_unique_path

# Rarer categories are mostly values shifted from other columns. This also bounds the model size.
MIN_CATEGORY_SHARE = 0.002
NUM_HASH_FEATURES = 2**13


def train_category_model(train_df: DataFrame, path: str) -> PipelineModel | None:
    """Fit naive Bayes on the tokens of `name` and `text`, then save and reload the model.

    Uses complement naive Bayes because the multinomial variant is biased towards the majority
    classes. Returns None if there are no training rows.
    """
    categories = _get_frequent_categories(train_df)
    if not categories:
        return None
    label = array_position(lit(categories), col("category")) - 1
    tokenized_df = _tokenize_listings(
        train_df.withColumn("label", label).filter(col("label") >= 0)
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    estimator = NaiveBayes(
        modelType="complement", probabilityCol="", rawPredictionCol=""
    )
    classifier = estimator.fit(hashing_tf.transform(tokenized_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=categories
    )
    PipelineModel([hashing_tf, classifier, label_converter]).write().overwrite().save(
        path
    )
    return PipelineModel.load(path)


def predict_categories(listings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_category`, which is null if there is no model."""
    if model is None:
        return listings.withColumn("predicted_category", lit(None).cast("string"))
    return model.transform(_tokenize_listings(listings)).select(
        *listings.columns, "predicted_category"
    )


def _get_frequent_categories(train_df: DataFrame) -> list[str]:
    """Return the categories that meet `MIN_CATEGORY_SHARE`, falling back to the most frequent."""
    counts = checkpoint(train_df.groupBy("category").count())
    total = counts.agg(F.sum("count")).first()[0]
    top_categories = counts.orderBy(desc("count"), "category").take(
        int(1 / MIN_CATEGORY_SHARE)
    )
    frequent_categories = [
        row for row in top_categories if row["count"] >= MIN_CATEGORY_SHARE * total
    ]
    return [row.category for row in frequent_categories or top_categories[:1]]


def _tokenize_listings(listings: DataFrame) -> DataFrame:
    """Tokenize `name` and `text` into lowercase `words`.

    Numbers are dropped because ratings, years and opening hours do not predict the category.
    """
    text = lower(concat_ws(" ", "name", "text"))
    return repartition_small_scan(listings).withColumn(
        "words", regexp_extract_all(text, lit(r"\p{L}+"), 0)
    )


def learned_category_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict categories for the listings without one and for a held-out test set.

    Listings whose zip code ends in 0 are held out. The model is saved to `<output>/model` and
    its test accuracy to `<output>/quality`.
    """
    output = output or make_unique_path(spark, "category-model")
    data_split = (
        when(trim(or_empty("category")) == "", "missing")
        .when(col("zip_code").endswith("0"), "test")
        .otherwise("train")
    )
    listings = read_table(spark, data_dir, MAP.table).withColumn(
        "data_split", data_split
    )
    model = train_category_model(
        listings.filter(col("data_split") == "train"), f"{output}/model"
    )
    predictions = predict_categories(
        listings.filter(col("data_split") != "train"), model
    )
    output_columns = [
        "domain",
        "name",
        "zip_code",
        "category",
        "data_split",
        "predicted_category",
    ]
    predictions = checkpoint(predictions.select(*output_columns))
    is_correct = (col("predicted_category") == col("category")).cast("int")
    metrics_df = predictions.filter(col("data_split") == "test").agg(
        count("*").alias("listings"), avg(is_correct).alias("accuracy")
    )
    write_report(metrics_df, f"{output}/quality")
    return predictions
