"""Streaming table of repeat buyers: customers who qualify for a loyalty programme by placing a second order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    collect_list,
    flatten,
    get,
    least,
    lit,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.amounts import sum_columns
from salesmart.operators.merging import append_keys_to_ledger
from salesmart.plans.marts import grains
from salesmart.sources.batch_store import Batch, BatchStore, KeyedTable, AppendOnlyTable
from salesmart.sources.tables import SalesTables
from salesmart.streaming.arrivals import merge_batches

CUSTOMER_ORDERS = AppendOnlyTable(
    "orders",
    "order_date date, order_id bigint, customer_id bigint, revenue decimal(38,6)",
)
BUYERS = KeyedTable(
    "buyers",
    "customer_id bigint, first_order_date date, second_order_date date, orders bigint, revenue decimal(38,6)",
    key="customer_id",
)


def refresh_repeat_buyers(
    lines: DataFrame, tables: SalesTables, target: str
) -> StreamingQuery:
    """Upsert the customers in each micro-batch. A late-arriving order can change their first two order dates."""

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        order_totals = grains.get_customer_orders(tables.replace(order_detail=batch_df))
        orders = append_keys_to_ledger(
            batch, CUSTOMER_ORDERS, order_totals, "order_date", ["order_id"]
        )
        batch.write(
            BUYERS, _merge_orders_into_buyers(batch.previous(BUYERS, orders), orders)
        )

    return merge_batches(lines, target, merge_batch)


def read_repeat_buyers(spark: SparkSession, target: str) -> DataFrame:
    """Return the first two order dates, order count and revenue of each customer with two or more orders."""
    return BatchStore(spark, target).read(BUYERS).where(col("orders") >= 2)


def _merge_orders_into_buyers(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    # Repeat each date at most twice, so the number of days bounds the collected array even for the largest customer.
    new_order_dates = array_repeat(
        "order_date", least(F.sum("is_new"), lit(2)).cast("int")
    )
    deltas = orders.groupBy("customer_id", "order_date").agg(
        new_order_dates.alias("dates"),
        F.sum("is_new").alias("orders"),
        *sum_columns("revenue"),
    )
    existing_buyers = buyers.select(
        "customer_id",
        array_compact(array("first_order_date", "second_order_date")).alias("dates"),
        "orders",
        "revenue",
    )
    sorted_dates = sort_array(flatten(collect_list("dates")))
    return (
        existing_buyers.unionByName(deltas.drop("order_date"))
        .groupBy("customer_id")
        .agg(
            get(sorted_dates, 0).alias("first_order_date"),
            get(sorted_dates, 1).alias("second_order_date"),
            *sum_columns("orders", "revenue"),
        )
    )
