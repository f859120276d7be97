"""Exploratory profiling of the sales fact: shape, measure distributions and a stratified sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.functions.amounts import safe_divide
from salesmart.functions.hashing import fingerprint
from salesmart.operators.distribution import box_stats, histogram, measure_frequencies
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.operators.profiling import table_shape, value_counts
from salesmart.operators.quantiles import (
    QUARTERS,
    compute_frequencies,
    quartile_column,
    compute_quartiles,
)
from salesmart.operators.sampling import stratified_sample
from salesmart.plans.marts import grains
from salesmart.plans.marts.star_schema import build_sales_fact
from salesmart.sources.schemas import MART_SCHEMAS
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import SalesTables, Source, load_tables

MEASURES = ("revenue", "order_qty")


def count_by_category(sales: DataFrame, tables: SalesTables) -> DataFrame:
    """Return ``line_count`` per non-null category, pre-aggregating by product before the category join."""
    product_counts = (
        sales.groupBy("product_id")
        .count()
        .join(grains.build_product_hierarchy(tables), "product_id", "left")
    )
    return value_counts(
        product_counts, "product_category", weight="count"
    ).withColumnRenamed("row_count", "line_count")


def fact_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row and column counts of the sales fact."""
    orders = grains.compute_order_totals(load_tables(spark, source))
    return table_shape(orders, "line_count", MART_SCHEMAS["vw_fact_sales"].names)


def category_line_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sales in each non-null category, most frequent first."""
    tables = load_tables(spark, source)
    return count_by_category(grains.build_sales(tables), tables)


def fact_histograms(spark: SparkSession, source: Source, bins: int = 50) -> DataFrame:
    """Compute histograms of line revenue and quantity."""
    return histogram(
        measure_frequencies(grains.build_sales(load_tables(spark, source)), MEASURES),
        bins,
    )


def fact_box_stats(spark: SparkSession, source: Source, k: float = 1.5) -> DataFrame:
    """Compute exact box-plot statistics of line revenue and quantity."""
    return box_stats(
        measure_frequencies(grains.build_sales(load_tables(spark, source)), MEASURES), k
    )


def order_value_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, quartiles and maximum of order value per month and territory group."""
    tables = load_tables(spark, source)
    group_keys = ["order_month", "territory_group"]
    orders = grains.with_territory(grains.compute_order_totals(tables), tables).select(
        "*", grains.order_month()
    )
    frequencies = compute_frequencies(orders, "revenue", group_keys)
    totals = frequencies.groupBy(*group_keys).agg(
        F.sum("frequency").alias("orders"),
        safe_divide(F.sum(col("value") * col("frequency")), F.sum("frequency")).alias(
            "aov"
        ),
        F.max("value").alias("max_order_value"),
    )
    return join_groups(
        totals, compute_quartiles(frequencies, group_keys), group_keys
    ).select(
        *group_keys,
        "orders",
        "aov",
        *(quartile_column(name).alias(name) for name in QUARTERS),
        "max_order_value"
    )


def stratified_fact_sample(
    spark: SparkSession, source: Source, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a weighted random sample of up to ``size`` sales per category, so rare categories are represented.

    Sampling runs on line fingerprints, and full rows are fetched only for the sampled keys.
    """
    tables = load_tables(spark, source)
    lines = grains.get_valid_lines(tables).drop("modified_date")
    lines = lines.withColumn("line_key", fingerprint(*lines.columns))
    sales = grains.with_product(
        grains.join_lines_to_orders(lines, tables), tables, "product_category"
    )
    sampled_keys = materialize(
        stratified_sample(sales, "product_category", "line_key", size, seed),
        "drawn-sales",
    )
    sampled_lines = (
        lookup_join(lines, sampled_keys, ["line_key"], "left_semi")
        .distinct()
        .join(sampled_keys, "line_key")
    )
    return build_sales_fact(
        grains.with_order_header(sampled_lines.drop("product_category"), tables),
        tables,
        "sample_weight",
    )
