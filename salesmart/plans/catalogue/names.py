"""Product-name normalization, and fuzzy matching to suggest missing categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from salesmart.functions.text import normalized_name
from salesmart.operators.joins import join_groups
from salesmart.operators.near_texts import nearest_within_one_edit
from salesmart.plans.marts import grains
from salesmart.sources.tables import Source, load_tables


def normalize_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's lowercased name (empty if null) and the number of products that share it."""
    products = load_tables(spark, source).product.select(
        "product_id",
        "product_name",
        normalized_name("product_name").alias("normalized_name"),
    )
    name_counts = products.groupBy("normalized_name").agg(
        count("*").alias("products_with_name")
    )
    return join_groups(products, name_counts, ["normalized_name"])


def match_unmapped_products(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest categories for unmapped products from mapped products whose names are within edit distance 1."""
    named_products = (
        grains.build_product_hierarchy(load_tables(spark, source))
        .where(col("product_name") != "")
        .select(
            "product_id",
            "product_category",
            normalized_name("product_name").alias("text"),
        )
    )
    is_unmapped = col("product_category").isNull()
    unmapped_products = named_products.where(is_unmapped).select("product_id", "text")
    candidates = named_products.where(~is_unmapped).select(
        "text", col("product_id").alias("match")
    )
    categories = named_products.select(
        col("product_id").alias("match"), "product_category"
    )
    nearest_matches = join_groups(
        nearest_within_one_edit(unmapped_products, candidates), categories, ["match"]
    )
    return join_groups(unmapped_products, nearest_matches, ["text"]).select(
        "product_id",
        col("match").alias("matched_product_id"),
        "edit_distance",
        col("product_category").alias("suggested_category"),
    )
