"""Partition counts that scale with the input size to keep per-task memory bounded.

Adaptive query execution coalesces partitions to a target compressed size. For narrow rows that means millions of
rows, which take ten times the space in each sort and hash table. It does not override an explicit partition count.
"""

import math

from pyspark.sql import DataFrame

# Session config key for the amount of input one task sorts or aggregates, in on-disk bytes.
TASK_SIZE_SETTING = "spark.salesmart.storedBytesPerTask"
_DEFAULT_TASK_SIZE = 16 << 20

# Spark's estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_SIZE = 1 << 56


def estimate_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count for shuffling roughly all of ``df``; None if it is small or of unknown size."""
    conf = df.sparkSession.conf
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    total_bytes = sum(size for size in leaf_sizes if size < _UNKNOWN_SIZE)
    num_tasks = math.ceil(
        total_bytes / int(conf.get(TASK_SIZE_SETTING, str(_DEFAULT_TASK_SIZE)))
    )
    return (
        max(num_tasks, int(conf.get("spark.sql.shuffle.partitions")))
        if num_tasks > 1
        else None
    )


def is_partitioned_by(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` is already partitioned by ``key``, as in a bucketed table, so a join needs no shuffle."""
    return (
        "Exchange"
        not in df.groupBy(key).count()._jdf.queryExecution().executedPlan().toString()
    )


def maybe_repartition(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is set. Spark partitions the other side of a join to match."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
