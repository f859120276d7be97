"""Customer loyalty metrics: retention, repurchase intervals and spend.

Purchases are aggregated to one row per customer and day or month before any window function runs, so
the date range bounds the window size for even the largest account.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    desc,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    min_by,
    struct,
    when,
)

from salesmart.functions.amounts import is_below_share, safe_divide, sum_columns, total
from salesmart.functions.dates import month_index
from salesmart.operators.calendar import fill_calendar
from salesmart.operators.ranking import with_running_totals
from salesmart.plans.marts import grains
from salesmart.sources.tables import Source, load_tables


def repeat_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers by their number of orders and return each group's size and revenue."""
    return (
        grains.get_customer_orders(load_tables(spark, source))
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), *sum_columns("revenue"))
        .groupBy("order_count")
        .agg(count("*").alias("customers"), *sum_columns("revenue"))
        .withColumn(
            "customer_share",
            safe_divide("customers", F.sum("customers").over(Window.partitionBy())),
        )
        .withColumn("is_repeat", col("order_count") >= 2)
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention and revenue for each monthly acquisition cohort, by months since first purchase."""
    months_since_first = month_index("order_month") - month_index("cohort_month")
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since_first")
    )
    return (
        grains.get_customer_orders(load_tables(spark, source))
        .groupBy("customer_id", grains.order_month())
        .agg(*sum_columns("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since_first.alias("months_since_first"))
        .agg(count("*").alias("active_customers"), *sum_columns("revenue"))
        .select(
            "cohort_month",
            "months_since_first",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def repurchase_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first, median and maximum interval between purchase dates for each returning customer."""
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        grains.get_customer_orders(load_tables(spark, source))
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", previous_order_date))
        .where(col("gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            min_by("gap", "order_date").alias("first_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def high_value_customers(
    spark: SparkSession, source: Source, share: float = 0.8
) -> DataFrame:
    """Rank customers with positive revenue and flag the smallest set that accounts for ``share`` of their total."""
    customer_revenue = (
        grains.get_customer_orders(load_tables(spark, source))
        .groupBy("customer_id")
        .agg(*sum_columns("revenue"))
    )
    ranked_df = with_running_totals(
        customer_revenue.where(col("revenue") > 0),
        [desc("revenue"), "customer_id"],
        ["revenue"],
    )
    preceding_revenue = col("running_revenue") - col("revenue")
    return ranked_df.select(
        "customer_id",
        "revenue",
        col("position").alias("spend_rank"),
        safe_divide("running_revenue", "total_revenue").alias("cumulative_share"),
        is_below_share(preceding_revenue, "total_revenue", share).alias(
            "is_high_value"
        ),
    )


def rolling_active_customers(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """Return exact daily counts of active (1+ orders) and repeat (2+) customers over a trailing window of ``days``.

    Instead of being exploded to every date it covers, a purchase emits a +1 delta on its order date
    and a -1 delta when it leaves the window or is superseded by the customer's next purchase.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    order_date = col("order_date")
    next_order_date = lead("order_date").over(customer_window)
    second_latest_order_date = when(col("count") >= 2, order_date).otherwise(
        lag(order_date).over(customer_window)
    )
    activity_intervals = (
        grains.compute_order_totals(load_tables(spark, source))
        .groupBy("customer_id", "order_date")
        .count()
        .withColumn("active_until", least(date_add(order_date, days), next_order_date))
        .withColumn(
            "repeat_until",
            least(
                greatest(date_add(second_latest_order_date, days), order_date),
                next_order_date,
            ),
        )
    )
    delta_events = array(
        _build_delta_event("order_date", 1, 1),
        _build_delta_event("active_until", -1, 0),
        _build_delta_event("repeat_until", 0, -1),
    )
    # Anonymous orders are excluded from the counts but still extend the date range.
    has_customer_id = col("customer_id").isNotNull()
    running_counts = (
        activity_intervals.select("customer_id", "order_date", inline(delta_events))
        .groupBy("day")
        .agg(
            F.sum(total("active", has_customer_id))
            .over(Window.orderBy("day"))
            .alias("active_customers"),
            F.sum(total("repeat", has_customer_id))
            .over(Window.orderBy("day"))
            .alias("repeat_customers"),
            F.max(F.max("order_date")).over(Window.partitionBy()).alias("last_sale"),
        )
    )
    daily_counts = fill_calendar(running_counts, "day").where(
        col("calendar_date") <= col("last_sale")
    )
    return daily_counts.select("calendar_date", "active_customers", "repeat_customers")


def _build_delta_event(
    date_column: str, active_delta: int, repeat_delta: int
) -> Column:
    return struct(
        col(date_column).alias("day"),
        lit(active_delta).alias("active"),
        lit(repeat_delta).alias("repeat"),
    )
