"""Approximate aggregations using fixed-size mergeable sketches, for when exact results are too expensive."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    year,
)

from salesmart.functions.amounts import sum_columns
from salesmart.functions.dates import month_index
from salesmart.operators.quantiles import QUARTERS
from salesmart.plans.marts import grains
from salesmart.sources.batch_store import Batch, BatchStore, SnapshotTable
from salesmart.sources.scratch import create_scratch_folder
from salesmart.sources.tables import Source, load_tables

# HyperLogLog sketches with 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes under 400 KB and has a rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_000

_MERGE_GROUPS = 512

CUSTOMER_SKETCHES = SnapshotTable(
    "customer_sketches", "territory_group string, order_month date, customers binary"
)


def approx_dashboard_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact revenue and approximate order and customer counts per month and category, with subtotals.

    Sketches are built once at the finest grain, then merged for the subtotals.
    """
    sketches = (
        grains.build_categorized_sales(load_tables(spark, source))
        .groupBy(grains.order_month(), "product_category")
        .agg(
            *sum_columns("revenue"),
            _build_hll_sketch("order_id").alias("orders"),
            _build_hll_sketch("customer_id").alias("customers"),
        )
    )
    grain = lit(["month_category", "month", "category", "total"])[
        grouping_id().cast("int")
    ]
    estimates = [
        _estimate_hll_union(name).alias(f"approx_{name}")
        for name in ("orders", "customers")
    ]
    return (
        sketches.cube("order_month", "product_category")
        .agg(grain.alias("grain"), *sum_columns("revenue"), *estimates)
        .select(
            "grain",
            "order_month",
            "product_category",
            "revenue",
            "approx_orders",
            "approx_customers",
        )
    )


def merge_customer_sketches(orders: DataFrame, target: str) -> None:
    """Merge orders into the customer sketches stored at ``target``, one per territory group and month.

    Adding a customer to a sketch is idempotent, so batches may overlap or be replayed.
    """

    def merge_batch(batch: Batch) -> None:
        new_sketches = orders.groupBy("territory_group", grains.order_month()).agg(
            _build_hll_sketch("customer_id")
        )
        grouped_sketches = (
            batch.previous(CUSTOMER_SKETCHES)
            .union(new_sketches)
            .groupBy("territory_group", "order_month")
        )
        batch.write(
            CUSTOMER_SKETCHES,
            grouped_sketches.agg(hll_union_agg("customers").alias("customers")),
        )

    BatchStore(orders.sparkSession, target).apply(uuid.uuid4().hex, merge_batch)


def estimate_stored_customer_reach(spark: SparkSession, target: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per territory group from stored sketches."""
    trailing_year_window = (
        Window.partitionBy("territory_group")
        .orderBy(month_index("order_month"))
        .rangeBetween(-11, 0)
    )
    sketches = BatchStore(spark, target).read(CUSTOMER_SKETCHES)
    return sketches.select(
        "territory_group",
        "order_month",
        hll_sketch_estimate("customers").alias("month_customers"),
        hll_sketch_estimate(
            hll_union_agg("customers").over(trailing_year_window)
        ).alias("trailing_year_customers"),
    )


def approx_customer_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate each region's distinct customers per month and trailing year.

    If ``target`` is given, the sketches are persisted there, so later runs need only the new lines.
    """
    tables = load_tables(spark, source)
    target = target or create_scratch_folder(spark, "customer-reach")
    merge_customer_sketches(
        grains.with_territory(grains.get_customer_orders(tables), tables), target
    )
    return estimate_stored_customer_reach(spark, target)


def approx_revenue_fences(
    spark: SparkSession, source: Source, k: float = 1.5
) -> DataFrame:
    """Estimate revenue quartiles and outlier fences per category and overall, within 0.1% rank error."""
    partial_sketches = (
        grains.build_categorized_sales(load_tables(spark, source))
        .groupBy("product_category", _merge_group_id())
        .agg(
            kll_sketch_agg_double(
                col("revenue").cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias("sketch")
        )
    )
    merged_sketches = partial_sketches.rollup("product_category").agg(
        (grouping("product_category") == 1).alias("is_total"),
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    q1, q3 = col("q1"), col("q3")
    return merged_sketches.select(
        "is_total",
        "product_category",
        kll_sketch_get_n_double("sketch").alias("line_count"),
        *(
            kll_sketch_get_quantile_double("sketch", lit(n / 4)).alias(name)
            for name, n in QUARTERS.items()
        ),
    ).withColumns(
        {"lower_fence": q1 - k * (q3 - q1), "upper_fence": q3 + k * (q3 - q1)}
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find products with at least ``min_share`` of a year's sales lines, using a frequent-items sketch.

    The sketch error is below 10% of ``min_share``, so every qualifying product is reported, and no
    product below 80% of ``min_share`` is.
    """
    share_threshold = 0.9 * min_share
    # With m counters, the sketch error is at most 3.5 / m of the total line count.
    top_k = int(1 / share_threshold) + 1
    num_counters = int(50 / min_share)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), lit(num_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    return (
        grains.build_sales(load_tables(spark, source))
        .where(col("product_id").isNotNull())
        .groupBy(year("order_date").alias("order_year"), _merge_group_id())
        .agg(partial_sketch.alias("sketch"), count("*").alias("year_lines"))
        .groupBy("order_year")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
                "leaders"
            ),
            *sum_columns("year_lines"),
        )
        .select(
            "order_year",
            inline("leaders").alias("product_id", "approx_lines"),
            "year_lines",
        )
        .where(col("approx_lines") >= share_threshold * col("year_lines"))
    )


def _merge_group_id() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _build_hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def _estimate_hll_union(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
