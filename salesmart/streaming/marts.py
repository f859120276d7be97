"""Append-only streaming marts at order line grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.lookups import fits_broadcast, lookup_join, with_salt_source
from salesmart.operators.partitioning import estimate_partitions
from salesmart.plans.marts import grains
from salesmart.plans.marts.star_schema import (
    build_fact_from_lines,
    materialize_hot_products,
)
from salesmart.sources.batch_store import (
    Batch,
    BatchStore,
    AppendOnlyTable,
    SnapshotTable,
)
from salesmart.sources.schemas import MART_SCHEMAS, SCHEMAS
from salesmart.sources.scratch import drop_scratch_tables, materialize
from salesmart.sources.tables import SalesTables
from salesmart.streaming.arrivals import merge_batches

FACT_SALES = AppendOnlyTable("fact_sales", MART_SCHEMAS["vw_fact_sales"])
HEADERS = AppendOnlyTable("headers", SCHEMAS["order_header"])
PENDING_LINES = SnapshotTable(
    "waiting_lines",
    "order_id bigint, product_id bigint, order_qty int, unit_price decimal(19,4), line_total decimal(38,6)",
)
ORDER_LINES = AppendOnlyTable(
    "order_lines",
    """order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, order_qty int,
    unit_price decimal(19,4), line_total decimal(38,6)""",
)


def refresh_fact_sales(
    lines: DataFrame, tables: SalesTables, target: str
) -> StreamingQuery:
    """Append incoming order lines to the sales fact table. Their headers must already be in ``tables``."""

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch_tables = tables.replace(order_detail=batch_df)
        # A micro-batch is a plain file scan, so the generated row ids are deterministic across task retries.
        salted_lines = with_salt_source(
            grains.get_valid_lines(batch_tables),
            xxhash64(monotonically_increasing_id()),
        )
        hot_products = materialize_hot_products(batch_tables)
        batch.write(
            FACT_SALES, build_fact_from_lines(salted_lines, batch_tables, hot_products)
        )
        if hot_products is not None:
            drop_scratch_tables(hot_products)

    return merge_batches(lines, target, merge_batch)


def read_fact_sales(spark: SparkSession, target: str) -> DataFrame:
    """Return the stored sales fact table."""
    return BatchStore(spark, target).read(FACT_SALES)


def refresh_order_lines(
    lines: DataFrame, headers: DataFrame, target: str
) -> StreamingQuery:
    """Join the order line and header streams, allowing either side to arrive arbitrarily late.

    A stream-stream join without a watermark would keep every line in state indefinitely. Here a line
    is buffered only until its header arrives.
    """

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_headers = batch.write(HEADERS, batch_df.where("is_header"))
        known_headers = batch.previous(HEADERS).union(new_headers)
        pending_lines = batch.previous(PENDING_LINES)
        unmatched_lines = pending_lines.union(
            batch_df.where("NOT is_header").select(*pending_lines.columns)
        )
        unmatched_order_ids = materialize(
            unmatched_lines.select("order_id").distinct(), "awaited-orders"
        )
        # Pre-filter the headers only if the order ids can be broadcast; it is not worth an extra shuffle.
        if fits_broadcast(unmatched_order_ids):
            known_headers = materialize(
                lookup_join(
                    known_headers, unmatched_order_ids, ["order_id"], "left_semi"
                ),
                "found-headers",
            )
        flagged_headers = known_headers.withColumn("is_paired", lit(True))
        joined_lines = lookup_join(
            unmatched_lines,
            flagged_headers,
            ["order_id"],
            tasks=estimate_partitions(unmatched_lines),
        )
        batch.write_split(joined_lines, col("is_paired"), ORDER_LINES, PENDING_LINES)
        drop_scratch_tables(unmatched_order_ids, known_headers)

    combined_stream = lines.withColumn("is_header", lit(False)).unionByName(
        headers.withColumn("is_header", lit(True)), allowMissingColumns=True
    )
    return merge_batches(combined_stream, target, merge_batch)


def read_order_lines(spark: SparkSession, target: str) -> DataFrame:
    """Return the order lines that have been joined to their header so far."""
    return BatchStore(spark, target).read(ORDER_LINES)
