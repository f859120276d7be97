"""Performance reports for products, price classes and discounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_r2,
    regr_slope,
    struct,
    unix_date,
    when,
)

from salesmart.functions.amounts import safe_divide, sum_columns, total
from salesmart.functions.text import normalize_code
from salesmart.operators.joins import join_groups
from salesmart.operators.partitioning import estimate_partitions, maybe_repartition
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import Source, load_tables


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, units, orders and share of category revenue for each product with sales."""
    tables = load_tables(spark, source)
    product_totals = (
        grains.compute_order_product_totals(tables)
        .groupBy("product_id")
        .agg(*sum_columns("revenue", "units"), count("*").alias("orders"))
    )
    product_attributes = grains.build_product_hierarchy(tables).select(
        "product_id", "product_name", "product_category"
    )
    products = materialize(
        product_totals.join(product_attributes, "product_id", "left"), "products"
    )
    category_totals = products.groupBy("product_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return join_groups(products, category_totals, ["product_category"]).select(
        "product_id",
        "product_name",
        "product_category",
        "revenue",
        "units",
        "orders",
        safe_divide("revenue", "category_revenue").alias("category_revenue_share"),
    )


def premium_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the price classes in each category, including the average total value of orders containing them."""
    tables = load_tables(spark, source)
    segment_keys = ["product_category", "product_class"]
    normalized_tables = tables.replace(
        product=tables.product.withColumn(
            "product_class", normalize_code("product_class")
        )
    )
    lines = grains.with_product(
        grains.get_valid_lines(tables), normalized_tables, *segment_keys
    )
    return (
        grains.with_order_header(
            grains.aggregate_lines(lines, "order_id", *segment_keys), tables
        )
        # Each order is already aggregated to one row per segment, so large orders don't skew this window.
        .withColumn(
            "order_value", F.sum("revenue").over(Window.partitionBy("order_id"))
        )
        .groupBy(*segment_keys)
        .agg(
            *sum_columns("revenue", "units"),
            count("*").alias("orders"),
            safe_divide(F.sum("order_value"), count("*")).alias("whole_order_aov"),
        )
    )


def discount_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total sales, discounted sales and discount cost per month and category."""
    tables = load_tables(spark, source)
    discount = col("unit_price_discount")
    is_discounted = discount > 0
    # Use doubles: the exact result exceeds the money type's scale, and the cost is reported as a double anyway.
    discount_cost = (
        col("unit_price").cast("double") * discount.cast("double") * col("order_qty")
    )
    order_category_totals = (
        grains.with_product(grains.get_valid_lines(tables), tables, "product_category")
        .groupBy("order_id", "product_category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("order_qty").alias("units"),
            total("revenue", is_discounted).alias("discounted_revenue"),
            total("order_qty", is_discounted).alias("discounted_units"),
            F.max(when(is_discounted, 1).otherwise(0)).alias("discounted_orders"),
            total(discount_cost, is_discounted).alias("discount_cost"),
        )
    )
    monthly_groups = grains.with_order_header(order_category_totals, tables).groupBy(
        grains.order_month(), "product_category"
    )
    return monthly_groups.agg(*sum_columns(*order_category_totals.columns[2:]))


def product_peak_demand(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Find each product's rolling window of ``days`` calendar days with the most units sold, the earliest on ties."""
    daily_units = (
        grains.build_sales(load_tables(spark, source))
        .where(col("product_id").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.sum("order_qty").alias("units"))
    )
    # Each product has at most one row per day here, so hot products don't skew this window.
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        maybe_repartition(daily_units, estimate_partitions(daily_units), "product_id")
        .withColumn("stretch_units", F.sum("units").over(rolling_window))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("total_units"),
            F.max("stretch_units").alias("peak_units"),
            F.min(struct(-col("stretch_units"), "order_date"))["order_date"].alias(
                "peak_end_date"
            ),
        )
        .withColumn("peak_share", safe_divide("peak_units", "total_units"))
    )


def discount_response_fit(
    spark: SparkSession, source: Source, min_lines: int = 30
) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per product, to identify promotion candidates.

    Products with fewer than ``min_lines`` sales, or only one distinct discount, are excluded.
    """
    quantity = col("order_qty")
    discount = col("unit_price_discount").cast("double")
    quantity_varies = F.min(quantity) < F.max(quantity)
    slope = when(quantity_varies, regr_slope(quantity, discount)).otherwise(0.0)
    return (
        grains.build_sales(load_tables(spark, source))
        .where(col("product_id").isNotNull() & col("unit_price_discount").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            (avg(quantity) - slope * avg(discount)).alias("intercept"),
            slope.alias("slope"),
            when(quantity_varies, regr_r2(quantity, discount)).alias("r_squared"),
            (F.min(discount) < F.max(discount)).alias("discount_varies"),
        )
        .where(col("discount_varies") & (col("line_count") >= min_lines))
        .drop("discount_varies")
    )
