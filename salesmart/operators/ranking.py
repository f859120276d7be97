"""Global row numbers and running totals, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from salesmart.operators.joins import join_groups
from salesmart.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` and, for each amount column, ``running_<amount>`` and ``total_<amount>``.

    ``order_by`` must have no ties. The table is split into range partitions of similar size. Each
    partition is processed independently, then offset by the totals of the preceding partitions.
    """
    partitioned_df = _partition_by_range(df, order_by)
    sum_inputs = {
        "position": lit(1),
        **{f"running_{amount}": col(amount) for amount in amounts},
    }
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned_df.groupBy("_range").agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(name)
            for name, value in sum_inputs.items()
        ),
        *(
            F.sum(F.sum(amount)).over(Window.partitionBy()).alias(f"total_{amount}")
            for amount in amounts
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        # The broadcast is small: one row per shuffle partition.
        partitioned_df.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: coalesce(name, lit(0)) + F.sum(value).over(running_window)
                for name, value in sum_inputs.items()
            }
        )
        .drop("_range")
    )


def with_exclusive_running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    amount: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the sum of ``amount`` over the preceding rows of the same group.

    ``order_by`` must be unique within a group. If a group spans several range partitions, its sum carries over.
    """
    partitioned_df = _partition_by_range(df, [*group_by, order_by])
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned_df.groupBy(*group_by, "_range").agg(
        F.sum(F.sum(amount)).over(offset_window).alias(output_column)
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        # Only a partition's first group can have an offset, so at most one row per shuffle partition is broadcast.
        join_groups(
            partitioned_df,
            broadcast(offsets.where(col(output_column).isNotNull())),
            [*group_by, "_range"],
            "left",
        )
        .withColumn(
            output_column,
            coalesce(output_column, lit(0))
            + F.sum(amount).over(running_window)
            - col(amount),
        )
        .drop("_range")
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
