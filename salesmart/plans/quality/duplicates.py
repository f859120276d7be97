"""Duplicate rows in the sales fact and their impact on reported revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.functions.amounts import sum_columns, total
from salesmart.operators.profiling import duplicate_rows
from salesmart.plans.marts import grains
from salesmart.plans.marts.star_schema import build_sales_fact
from salesmart.sources.tables import Source, load_tables


def duplicate_fact_row_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact duplicate fact rows, excluding the first occurrence of each."""
    return duplicate_revenue_impact(spark, source).agg(
        total("duplicate_rows").alias("duplicate_row_count")
    )


def duplicate_order_product_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return every fact row whose (``order_id``, ``product_id``) key occurs more than once."""
    tables = load_tables(spark, source)
    duplicate_lines = duplicate_rows(
        grains.get_valid_lines(tables), ["order_id", "product_id"]
    )
    return build_sales_fact(
        grains.join_lines_to_orders(duplicate_lines, tables), tables
    )


def duplicate_revenue_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much exact duplicate sales overstate monthly revenue, ignoring ``modified_date`` when comparing."""
    tables = load_tables(spark, source)
    lines = grains.get_valid_lines(tables).drop("modified_date")
    occurrences = col("count")
    revenue = col("revenue")
    measures = {
        "line_count": occurrences,
        "duplicate_rows": occurrences - 1,
        "revenue": revenue * occurrences,
        "deduplicated_revenue": revenue,
    }
    distinct_lines = lines.groupBy(*lines.columns).count()
    orders = distinct_lines.groupBy("order_id").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    return (
        grains.with_order_header(orders, tables)
        .groupBy(grains.order_month())
        .agg(*sum_columns(*measures))
        .withColumn("overstated_revenue", revenue - col("deduplicated_revenue"))
    )
