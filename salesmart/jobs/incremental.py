"""Incrementally merge deliveries of order lines into stored tables.

Merges are idempotent, and an interrupted merge leaves the previous table version readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesmart.functions.amounts import sum_columns
from salesmart.operators.merging import newest_versions, append_keys_to_ledger
from salesmart.operators.sieves import build_bloom_filter, split_by_bloom_filter
from salesmart.plans.marts import grains
from salesmart.sources.batch_store import (
    Batch,
    BatchStore,
    KeyedTable,
    AppendOnlyTable,
    SnapshotTable,
)
from salesmart.sources.schemas import SCHEMAS, conform_to_schema
from salesmart.sources.scratch import drop_scratch_tables, materialize
from salesmart.sources.tables import SalesTables

SUMMARY = SnapshotTable(
    "summary",
    """order_date date, product_category string, line_count bigint, orders bigint, revenue decimal(38,6),
    last_delivery int""",
)
ORDER_CATEGORIES = AppendOnlyTable(
    "order_categories",
    "order_date date, order_id bigint, product_category string, line_count bigint, revenue decimal(38,6)",
)
CURRENT_LINES = KeyedTable("current_lines", SCHEMAS["order_detail"], key="line_id")

# Line versions are ordered by modified_date. The other columns break ties independently of arrival order.
VERSION_PRECEDENCE = (
    "modified_date",
    "order_id",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
)


def merge_into_summary(
    lines: DataFrame, delivery: int, tables: SalesTables, target: str
) -> bool:
    """Merge a delivery's sales into the daily category summary. Return False if it was already merged.

    Late-arriving lines are attributed to their order date. An order spanning several deliveries is counted once.
    """

    def merge(batch: Batch) -> None:
        totals = grains.compute_order_category_totals(
            tables.replace(order_detail=lines)
        )
        flagged_totals = append_keys_to_ledger(
            batch,
            ORDER_CATEGORIES,
            totals,
            "order_date",
            ["order_id", "product_category"],
        )
        changes = flagged_totals.withColumnRenamed("is_new", "orders").withColumn(
            "last_delivery", lit(delivery)
        )
        merged = (
            batch.previous(SUMMARY)
            .unionByName(changes.drop("order_id"))
            .groupBy("order_date", "product_category")
            .agg(
                *sum_columns("line_count", "orders", "revenue"),
                F.max("last_delivery").alias("last_delivery")
            )
        )
        batch.write(SUMMARY, merged)

    return BatchStore(lines.sparkSession, target).apply(delivery, merge)


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    """Read line counts, order counts and revenue by day and category across all merged deliveries."""
    return BatchStore(spark, target).read(SUMMARY)


def merge_line_versions(lines: DataFrame, delivery: int | str, target: str) -> bool:
    """Upsert a delivery's new and corrected lines. Return False if it was already merged."""

    def merge(batch: Batch) -> None:
        previous_lines, _ = upsert_lines(batch, lines)
        drop_scratch_tables(previous_lines)

    return BatchStore(lines.sparkSession, target).apply(delivery, merge)


def read_current_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest version of every merged order line."""
    return BatchStore(spark, target).read(CURRENT_LINES)


def upsert_lines(batch: Batch, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest version of each line id in ``lines`` and return the previous and current rows for those ids.

    A new id that appears only once needs no deduplication, so its row is written without a shuffle. The previous
    rows are a scratch table that the caller must clean up with ``drop_scratch_tables``.
    """
    lines = conform_to_schema(lines, "order_detail")
    bloom_filter = materialize(
        build_bloom_filter(batch.contested_keys(CURRENT_LINES, lines), "line_id"),
        "contested-ids",
    )
    merge_candidates, new_lines = split_by_bloom_filter(lines, bloom_filter, "line_id")
    merge_candidates = materialize(merge_candidates, "contested-lines")
    previous_lines = materialize(
        batch.previous(CURRENT_LINES, merge_candidates), "earlier-lines"
    )
    latest_versions = newest_versions(
        previous_lines.union(merge_candidates), "line_id", VERSION_PRECEDENCE
    )
    current_lines = batch.write(CURRENT_LINES, new_lines.union(latest_versions))
    drop_scratch_tables(bloom_filter, merge_candidates)
    return previous_lines, current_lines
