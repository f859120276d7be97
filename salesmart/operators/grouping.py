"""Grouping by a key and additional columns in a single shuffle, with a configurable partition count.

Spark runs a partial aggregation before the shuffle. When nearly every row is its own group, this saves little
and needs a hash table as large as the task's input. This module repartitions by key before aggregating instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.operators.lookups import has_hot_key
from salesmart.operators.partitioning import maybe_repartition

Step = Callable[[DataFrame], DataFrame]


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Step,
    tasks: int | None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Repartition by ``key`` if ``tasks`` is set, then apply ``transform``, which must handle each key independently.

    Rows with hot keys skip the repartition, so they still get map-side aggregation and don't skew a partition.
    ``key_source`` is an optional DataFrame that has the same hot keys as ``df`` and is cheaper to scan.
    """
    is_hot_key = has_hot_key(df, [key], key_source) if tasks else None
    if is_hot_key is None:
        return transform(maybe_repartition(df, tasks, key))
    return transform(maybe_repartition(df.where(~is_hot_key), tasks, key)).union(
        transform(df.where(is_hot_key))
    )
