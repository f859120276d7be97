"""Predict categories from product names, as an alternative to the rate-limited remote service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    lit,
    log,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from salesmart.functions.text import normalized_name
from salesmart.models.holdout import is_held_out
from salesmart.operators.lookups import lookup_join
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import Source, load_tables


def product_category_classifier(
    spark: SparkSession, source: Source, seed: int = 0, smoothing: float = 5.0
) -> DataFrame:
    """Predict every product's category with a naive Bayes model of the words in its name.

    A fifth of the categorized products (``is_holdout``) is held out from training, so comparing their
    ``predicted_category`` with ``known_category`` estimates the accuracy of the other predictions.

    There is no minimum word frequency. Each word gets ``smoothing`` pseudo-counts, distributed in proportion to
    category size, so that a brand or typo seen only once has little weight.
    """
    is_categorized = col("known_category").isNotNull()
    products = materialize(
        grains.build_product_hierarchy(load_tables(spark, source))
        .select(
            "product_id",
            col("product_category").alias("known_category"),
            _tokenize_name().alias("words"),
        )
        .withColumn("is_holdout", is_categorized & is_held_out("product_id", seed)),
        "product-words",
    )
    training = products.where(is_categorized & ~col("is_holdout"))
    if training.isEmpty():
        predictions = products.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        predictions = _predict(training, products, smoothing)
    return predictions.select(
        "product_id", "known_category", "is_holdout", "predicted_category"
    )


def _tokenize_name() -> Column:
    """Return the distinct alphabetic tokens in a name, plus an empty token shared by all names."""
    tokens = regexp_extract_all(normalized_name("product_name"), lit(r"\p{L}+"), 0)
    return array_append(array_distinct(tokens), "")


def _predict(training: DataFrame, products: DataFrame, smoothing: float) -> DataFrame:
    """Assign each product its highest-scoring category.

    The model is a table with one row per observed word and category pair, so it has no size limit.
    """
    word = explode("words").alias("word")
    word_weights = lookup_join(
        products.select("product_id", word),
        _compute_word_weights(training, smoothing),
        ["word"],
        "inner",
    )
    scores = word_weights.groupBy("product_id", "category").agg(
        F.sum("weight").alias("score")
    )
    top_category = min_by("category", struct(-col("score"), "category")).alias(
        "predicted_category"
    )
    return products.join(scores.groupBy("product_id").agg(top_category), "product_id")


def _compute_word_weights(training: DataFrame, smoothing: float) -> DataFrame:
    """Compute each word's log-likelihood in each category, relative to a category in which it never occurs.

    The empty token carries the category's prior. Weights are decimals, so that their sums don't depend on order.
    """
    category = col("known_category").alias("category")
    priors = training.groupBy(category).agg(
        (count("*") / training.count()).alias("share")
    )
    counts = (
        training.select(category, explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    odds = when(col("word") == "", col("share")).otherwise(
        1 + col("count") / (smoothing * col("share"))
    )
    weights = lookup_join(
        counts, materialize(priors, "category-shares"), ["category"], "inner"
    )
    return materialize(
        weights.select(
            "word", "category", log(odds).cast("decimal(12,9)").alias("weight")
        ),
        "weights",
    )
