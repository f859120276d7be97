"""Co-purchase reports for product bundling and upselling."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from salesmart.functions.amounts import is_below_share, safe_divide, sum_columns
from salesmart.operators.components import connected_components
from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.itemsets import find_frequent_itemsets
from salesmart.operators.joins import join_groups
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import SalesTables, Source, load_tables


def build_basket_items(tables: SalesTables) -> DataFrame:
    """Materialize one row per order (``basket``) and distinct product (``item``) in that order."""
    items = (
        grains.compute_order_product_totals(tables)
        .where(col("product_id").isNotNull())
        .select("order_id", "product_id")
    )
    return materialize(items.toDF("basket", "item"), "basket-items")


def product_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders. A ``lift`` above 1 means positive association."""
    items = build_basket_items(load_tables(spark, source))
    total_orders = items.agg(count_distinct("basket").cast("double")).scalar()
    pairs = find_frequent_pairs(items, min_orders).toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("orders_together") * total_orders / lift_denominator
    )


def frequent_product_bundles(
    spark: SparkSession,
    source: Source,
    min_orders: int = 10,
    min_support: float = 0.001,
) -> DataFrame:
    """Return product itemsets of any size that meet both the ``min_orders`` and ``min_support`` thresholds."""
    items = build_basket_items(load_tables(spark, source))
    total_orders = items.select("basket").distinct().count()
    min_support_count = max(
        min_orders, math.ceil(total_orders * Fraction(str(min_support)))
    )
    return find_frequent_itemsets(items, min_support_count).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("bundle_size"),
        col("baskets").alias("orders"),
        safe_divide("baskets", lit(total_orders)).alias("support"),
    )


def product_bundle_families(
    spark: SparkSession, source: Source, min_orders: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are linked if they share at least ``min_orders`` orders and ``min_share`` of each one's orders.
    """
    pairs = find_frequent_pairs(
        build_basket_items(load_tables(spark, source)), min_orders
    )
    is_below_min_share = is_below_share(
        "together", greatest("baskets_a", "baskets_b"), min_share
    )
    edges = materialize(
        pairs.where(~is_below_min_share).select("item_a", "item_b"), "product-links"
    )
    endpoints = edges.select(explode(array("item_a", "item_b")).alias("product_id"))
    components = connected_components(edges, "item_a", "item_b").toDF(
        "product_id", "family_id"
    )
    component_sizes = components.groupBy("family_id").agg(
        count("*").alias("family_size")
    )
    degrees = endpoints.groupBy("product_id").agg(count("*").alias("link_count"))
    return join_groups(components, component_sizes, ["family_id"]).join(
        degrees, "product_id"
    )


def category_attach_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how often orders with one category also contain another, and the attached category's revenue.

    Orders with the same set of categories are aggregated first, so pairs are generated once per distinct set.
    """
    category = col("product_category")
    anchor = col("anchor_category")
    category_set_totals = (
        grains.compute_order_category_totals(load_tables(spark, source))
        .where(category.isNotNull())
        .withColumn(
            "mix",
            sort_array(collect_list(category).over(Window.partitionBy("order_id"))),
        )
        .groupBy("mix", category)
        .agg(count("*").alias("orders"), *sum_columns("revenue"))
    )
    # The row pairing a category with itself holds that category's total order count.
    anchor_orders = F.max(when(anchor == category, col("orders"))).over(
        Window.partitionBy(anchor)
    )
    return (
        category_set_totals.withColumn("anchor_category", explode("mix"))
        .groupBy(anchor, category)
        .agg(*sum_columns("orders", "revenue"))
        .withColumn("anchor_orders", anchor_orders)
        .where(anchor != category)
        .select(
            anchor,
            category.alias("attached_category"),
            "anchor_orders",
            col("orders").alias("attached_orders"),
            safe_divide("orders", "anchor_orders").alias("attach_rate"),
            col("revenue").alias("attached_revenue"),
        )
    )
