"""Exploratory data profiling of the sales fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salesmart.functions.amounts import total
from salesmart.operators.distribution import box_stats, histogram, measure_frequencies
from salesmart.operators.joins import combine_single_rows
from salesmart.operators.profiling import duplicate_row_count, duplicate_rows
from salesmart.plans.distributions.outliers import get_top_outliers
from salesmart.plans.distributions.overview import MEASURES, count_by_category
from salesmart.plans.marts import grains
from salesmart.plans.marts.star_schema import build_sales_fact
from salesmart.session import run_concurrently
from salesmart.sources.files import replace_table
from salesmart.sources.scratch import materialize, create_scratch_folder
from salesmart.sources.tables import Source, load_tables

PREVIEW_ROWS = 5


def fact_exploration_profile(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the sales fact profile to ``target`` as Parquet tables and return its one-row ``summary``.

    Lines and orders are joined once for all analyses. The summary is computed from the saved detail tables,
    so it is always consistent with them.
    """
    tables = load_tables(spark, source)
    target = target or create_scratch_folder(spark, "profile")
    sales = materialize(grains.build_sales(tables).drop("modified_date"), "sales")
    frequencies = measure_frequencies(sales, MEASURES)
    detail_tables = {
        "preview": build_sales_fact(sales.limit(PREVIEW_ROWS), tables),
        "histograms": histogram(frequencies),
        "box_stats": box_stats(frequencies),
        "top_outliers": get_top_outliers(sales, tables),
        "category_counts": count_by_category(sales, tables),
        "repeated_order_products": build_sales_fact(
            duplicate_rows(sales, ["order_id", "product_id"]), tables
        ),
    }
    write_tasks = [
        partial(replace_table, df, target, name) for name, df in detail_tables.items()
    ]
    saved_tables = dict(zip(detail_tables, run_concurrently(spark, write_tasks)))
    return replace_table(_build_summary(sales, saved_tables), target, "summary")


def _build_summary(sales: DataFrame, detail_tables: dict[str, DataFrame]) -> DataFrame:
    revenue_stats = detail_tables["box_stats"].where(col("measure_name") == "revenue")
    duplicate_order_products = detail_tables["repeated_order_products"]
    return combine_single_rows(
        sales.agg(
            count("*").alias("row_count"),
            lit(len(detail_tables["preview"].columns)).alias("column_count"),
        ),
        revenue_stats.agg(
            *(
                F.max(name).alias(name)
                for name in ("q1", "q3", "lower_fence", "upper_fence")
            ),
            total("outlier_count").alias("outlier_count"),
        ),
        detail_tables["top_outliers"].agg(
            F.max("revenue").alias("top_outlier_revenue")
        ),
        detail_tables["category_counts"].agg(count("*").alias("category_count")),
        # Exact duplicates share an order and product, so this subset contains all of them.
        duplicate_row_count(duplicate_order_products),
        duplicate_order_products.agg(count("*").alias("repeated_order_product_rows")),
    )
