"""Revenue reports updated incrementally from the order line stream instead of being recomputed daily."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.amounts import safe_divide, sum_columns
from salesmart.jobs.incremental import upsert_lines
from salesmart.operators.merging import add_totals, append_keys_to_ledger
from salesmart.plans.kpi.drops import score_days
from salesmart.plans.marts import grains
from salesmart.plans.revenue.trends import TERRITORY_COLUMNS, year_month_keys
from salesmart.sources.batch_store import (
    Batch,
    BatchStore,
    AppendOnlyTable,
    SnapshotTable,
)
from salesmart.sources.scratch import drop_scratch_tables
from salesmart.sources.tables import SalesTables
from salesmart.streaming.arrivals import merge_batches

DAILY_SALES = SnapshotTable(
    "daily_sales",
    "order_date date, daily_revenue decimal(38,6), prev_7day_avg double, revenue_ratio double, revenue_drop_flag int",
)
TERRITORY_ORDERS = AppendOnlyTable(
    "orders",
    "order_date date, order_id bigint, territory_id bigint, revenue decimal(38,6)",
)
REGIONAL_TRENDS = SnapshotTable(
    "regional_trends",
    """territory_group string, territory_name string, order_year int, order_month int,
    monthly_revenue decimal(38,6), orders bigint, aov double""",
)
CORRECTED_REVENUE = SnapshotTable(
    "corrected_revenue",
    "order_date date, line_count bigint, units bigint, daily_revenue decimal(38,6)",
)


def refresh_daily_sales(
    lines: DataFrame, tables: SalesTables, target: str
) -> StreamingQuery:
    """Update daily revenue and its drop flags by adding each micro-batch's totals to the stored daily totals.

    All days are rescored after each batch, since a late-arriving line also changes the baseline of later days.
    """

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        orders = grains.compute_order_totals(
            tables.replace(order_detail=batch_df)
        ).withColumnRenamed("revenue", "daily_revenue")
        previous_totals = batch.previous(DAILY_SALES).select(
            "order_date", "daily_revenue"
        )
        batch.write(
            DAILY_SALES, score_days(add_totals(previous_totals, orders, ["order_date"]))
        )

    return merge_batches(lines, target, merge_batch)


def read_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """Return the revenue, trailing average, revenue ratio and drop flag for each day with sales."""
    return BatchStore(spark, target).read(DAILY_SALES)


def refresh_regional_trends(
    lines: DataFrame, tables: SalesTables, target: str
) -> StreamingQuery:
    """Incrementally update monthly trends per territory. An order that spans micro-batches is counted once."""

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        order_totals = grains.compute_order_totals(
            tables.replace(order_detail=batch_df)
        )
        orders = append_keys_to_ledger(
            batch, TERRITORY_ORDERS, order_totals, "order_date", ["order_id"]
        )
        deltas = grains.with_territory(orders, tables).select(
            *TERRITORY_COLUMNS,
            *year_month_keys(),
            col("revenue").alias("monthly_revenue"),
            col("is_new").alias("orders")
        )
        group_keys = [*TERRITORY_COLUMNS, "order_year", "order_month"]
        merged = add_totals(
            batch.previous(REGIONAL_TRENDS).drop("aov"), deltas, group_keys
        )
        batch.write(
            REGIONAL_TRENDS,
            merged.withColumn("aov", safe_divide("monthly_revenue", "orders")),
        )

    return merge_batches(lines, target, merge_batch)


def read_regional_trends(spark: SparkSession, target: str) -> DataFrame:
    """Return revenue, order count and average order value per territory and month."""
    return BatchStore(spark, target).read(REGIONAL_TRENDS)


def refresh_corrected_revenue(
    lines: DataFrame, tables: SalesTables, target: str
) -> StreamingQuery:
    """Incrementally update daily revenue, counting only the latest version of each order line.

    For every line id in a micro-batch, the stored version is retracted from the totals and the latest
    version is added. A line's header must therefore already be in ``tables``, and its date must not change.
    """

    def get_signed_measures(line_versions: DataFrame, sign: int) -> DataFrame:
        return grains.get_valid_lines(
            tables.replace(order_detail=line_versions)
        ).select(
            "order_id",
            lit(sign).alias("line_count"),
            (col("order_qty") * sign).alias("units"),
            (col("revenue") * sign).alias("daily_revenue"),
        )

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        previous_lines, latest_lines = upsert_lines(batch, batch_df)
        line_deltas = get_signed_measures(latest_lines, 1).union(
            get_signed_measures(previous_lines, -1)
        )
        order_deltas = line_deltas.groupBy("order_id").agg(
            *sum_columns("line_count", "units", "daily_revenue")
        )
        deltas = grains.with_order_header(
            order_deltas, tables.replace(order_detail=latest_lines)
        )
        merged = add_totals(batch.previous(CORRECTED_REVENUE), deltas, ["order_date"])
        batch.write(CORRECTED_REVENUE, merged.where(col("line_count") > 0))
        drop_scratch_tables(previous_lines)

    return merge_batches(lines, target, merge_batch)


def read_corrected_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Return line count, units and revenue per day, excluding duplicate and superseded lines."""
    return BatchStore(spark, target).read(CORRECTED_REVENUE)
