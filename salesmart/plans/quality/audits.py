"""Audits that explain data-quality findings and reconcile the sales fact with the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    to_date,
    when,
)

from salesmart.functions.amounts import MONEY, expected_line_total, total
from salesmart.plans.marts import grains
from salesmart.plans.quality.checks import has_invalid_quantity
from salesmart.sources.tables import Source, load_tables


def missing_category_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Report the first failed hierarchy lookup and the amount affected for each product with uncategorized lines."""
    tables = load_tables(spark, source)
    product_totals = tables.order_detail.groupBy("product_id").agg(
        count("*").alias("line_count"), total("line_total").alias("amount")
    )
    categories = tables.product_category.withColumn("found_category", lit(True))
    subcategories = tables.product_subcategory.withColumn(
        "found_subcategory", lit(True)
    )
    products = tables.product.withColumn("found_product", lit(True))
    joined = product_totals.join(products, "product_id", "left").join(
        subcategories.join(categories, "category_id", "left"), "subcategory_id", "left"
    )
    # Columns in join order from line to category name. The first null column determines the cause.
    cause_by_column = {
        "product_id": "null_product",
        "found_product": "unknown_product",
        "subcategory_id": "null_subcategory",
        "found_subcategory": "unknown_subcategory",
        "category_id": "null_category",
        "found_category": "unknown_category",
        "category_name": "unnamed_category",
    }
    cause = coalesce(
        *(
            when(col(column).isNull(), label)
            for column, label in cause_by_column.items()
        )
    )
    uncategorized = joined.where(col("category_name").isNull())
    return uncategorized.select(
        "product_id", cause.alias("cause"), "line_count", "amount"
    )


def fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile all raw lines and orders with the fact by month, giving the reason for each exclusion."""
    tables = load_tables(spark, source)
    line_outcome = (
        when(col("line_total").isNull(), "null_total")
        .when(col("order_qty").isNull(), "null_qty")
        .when(has_invalid_quantity(), "invalid_qty")
        .otherwise("in_fact")
    )
    outcome_totals = tables.order_detail.groupBy(
        "order_id", line_outcome.alias("line_outcome")
    ).agg(count("*").alias("line_count"), F.sum("line_total").alias("amount"))
    headers = tables.order_header.select(
        "order_id", grains.order_month(), lit(True).alias("has_header")
    )
    outcome = when(
        col("has_header"), coalesce("line_outcome", lit("no_lines"))
    ).otherwise("no_header")
    return (
        outcome_totals.join(headers, "order_id", "full")
        .groupBy("order_month", outcome.alias("outcome"))
        .agg(
            total("line_count").alias("line_count"),
            count_distinct("order_id").alias("orders"),
            total("amount").alias("amount"),
        )
    )


def line_total_mismatches(
    spark: SparkSession, source: Source, tolerance: float = 0.01
) -> DataFrame:
    """Return raw lines whose stored total, which reports use as is, differs from discounted price x quantity."""
    return (
        load_tables(spark, source)
        .order_detail.withColumn(
            "expected_total",
            expected_line_total("unit_price", "unit_price_discount", "order_qty"),
        )
        .withColumn("difference", col("line_total") - col("expected_total"))
        .where(F.abs("difference") > lit(tolerance).cast(MONEY))
    )


def late_revenue_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of each day's revenue was restated by late-arriving lines, written after the order date."""
    tables = load_tables(spark, source)
    load_totals = grains.aggregate_lines(
        grains.get_valid_lines(tables),
        "order_id",
        to_date("modified_date").alias("load_date"),
    )
    delay_days = greatest(datediff("load_date", "order_date"), lit(0))
    return (
        grains.with_order_header(load_totals, tables)
        .groupBy("order_date")
        .agg(
            total("revenue", delay_days == 0).alias("same_day_revenue"),
            total("revenue", delay_days > 0).alias("late_revenue"),
            F.sum("revenue").alias("final_revenue"),
            total("line_count", delay_days > 0).alias("late_lines"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
