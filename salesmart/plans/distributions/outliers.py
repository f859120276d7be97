"""Revenue outliers: sales more than ``k`` interquartile ranges below Q1 or above Q3."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.functions.amounts import total
from salesmart.operators.distribution import (
    iqr_fences,
    iqr_outliers,
    top_outliers,
    top_rows,
)
from salesmart.operators.quantiles import (
    Fences,
    compute_frequencies,
    quartile_column,
    with_quartiles,
)
from salesmart.operators.trimming import trim_outliers
from salesmart.plans.marts import grains
from salesmart.plans.marts.star_schema import build_sales_fact
from salesmart.sources.schemas import MART_SCHEMAS
from salesmart.sources.tables import SalesTables, Source, load_tables


def get_top_outliers(
    sales: DataFrame, tables: SalesTables, n: int = 10, k: float = 1.5
) -> DataFrame:
    """Return the top ``n`` outliers as fact rows. IDs break all ties, so names are looked up only for those rows."""
    projected_sales = sales.select(
        *(name for name in MART_SCHEMAS["vw_fact_sales"].names if name in sales.columns)
    )
    return top_rows(
        build_sales_fact(top_outliers(projected_sales, "revenue", n, k), tables),
        "revenue",
        n,
    )


def revenue_fences(spark: SparkSession, source: Source, k: float = 1.5) -> DataFrame:
    """Return the exact quartiles and outlier fences of line revenue."""
    return iqr_fences(grains.build_sales(load_tables(spark, source)), "revenue", k)


def revenue_outliers(spark: SparkSession, source: Source, k: float = 1.5) -> DataFrame:
    """Return all fact rows whose revenue lies outside the fences."""
    tables = load_tables(spark, source)
    return build_sales_fact(
        iqr_outliers(grains.build_sales(tables), "revenue", k), tables
    )


def top_revenue_outliers(
    spark: SparkSession, source: Source, n: int = 10, k: float = 1.5
) -> DataFrame:
    """Return the ``n`` outliers with the highest revenue."""
    tables = load_tables(spark, source)
    return get_top_outliers(grains.build_sales(tables), tables, n, k)


def product_outlier_fences(
    spark: SparkSession, source: Source, k: float = 1.5
) -> DataFrame:
    """Compute fences and outlier totals per product, so a high price alone does not make a sale an outlier."""
    frequencies = compute_frequencies(
        grains.build_sales(load_tables(spark, source)), "revenue", ["product_id"]
    )
    fences = Fences.of_row(k)
    is_outlier = col("is_outlier")
    return (
        with_quartiles(frequencies, ["product_id"])
        .withColumn("is_outlier", fences.exclude("value"))
        .groupBy("product_id", "q1_x4", "q3_x4")
        .agg(
            F.sum("frequency").alias("line_count"),
            quartile_column("q1").alias("q1"),
            quartile_column("q3").alias("q3"),
            fences.lower.alias("lower_fence"),
            fences.upper.alias("upper_fence"),
            total("frequency", is_outlier).alias("outlier_count"),
            total(col("value") * col("frequency"), is_outlier).alias("outlier_revenue"),
        )
        .drop("q1_x4", "q3_x4")
    )


def repeated_outlier_trimming(
    spark: SparkSession, source: Source, k: float = 1.5
) -> DataFrame:
    """Return each category's line revenue range after iteratively removing outliers until none remain."""
    trimmed_stats = trim_outliers(
        grains.build_categorized_sales(load_tables(spark, source)),
        "revenue",
        "product_category",
        k,
    )
    return trimmed_stats.withColumnsRenamed(
        {"row_count": "line_count", "kept_total": "kept_revenue"}
    )
