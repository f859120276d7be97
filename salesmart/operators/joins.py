"""Helpers for combining rows with aggregates without unbounded windows or cross joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame with one row per group, using null-safe equality to match ``groupBy`` semantics.

    A window would process a whole group in one task. With a join, Spark broadcasts ``groups`` if it is
    small at runtime, and otherwise splits skewed partitions. Skew join optimization requires both sides to read
    directly from a shuffle, which null-safe join keys ensure: they never reuse the aggregate's partitioning.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one wide row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.agg(*(F.max(column).alias(column) for column in union_df.columns))
