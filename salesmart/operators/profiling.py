"""Basic data profiling: table shape, null counts, value counts and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, shiftright

from salesmart.functions.amounts import total
from salesmart.operators.lookups import lookup_join

# Integers that differ only in this many low-order bits are counted in the same aggregate row.
_NEIGHBOUR_BITS = 3


def table_shape(
    df: DataFrame, weight: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``.

    If ``df`` is pre-aggregated, ``weight`` names its row count column and ``columns`` lists the original columns.
    """
    row_count = total(weight) if weight else count("*")
    return df.agg(
        row_count.alias("row_count"),
        lit(len(columns or df.columns)).alias("column_count"),
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``total_rows`` and each column's null count as ``null_<column>``."""
    null_counts = [
        count_if(col(column).isNull()).alias(f"null_{column}") for column in columns
    ]
    return df.groupBy(*group_by).agg(count("*").alias("total_rows"), *null_counts)


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return ``row_count`` per non-null value in descending order, optionally weighted by the ``weight`` column."""
    row_count = F.sum(weight) if weight else count("*")
    non_null_df = df.where(col(column).isNotNull())
    return (
        non_null_df.groupBy(column)
        .agg(row_count.alias("row_count"))
        .orderBy(desc("row_count"), column)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once. ``duplicate_count`` includes the first occurrence."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("duplicate_count"))
    return key_counts.where(col("duplicate_count") > 1)


def duplicate_id_count(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``duplicate_ids``, the number of ``duplicate_keys`` in an integer column.

    Adjacent IDs share one row of counters, which reduces the number of rows shuffled for sequential IDs.
    """
    slot_mask = (1 << _NEIGHBOUR_BITS) - 1
    slot = coalesce(col(key).bitwiseAND(slot_mask), lit(0))
    counters = {
        f"slot_{number}": count_if(slot == number) for number in range(slot_mask + 1)
    }
    slot_counts = df.groupBy(shiftright(key, _NEIGHBOUR_BITS)).agg(
        *(expr.alias(name) for name, expr in counters.items())
    )
    return slot_counts.agg(
        total(sum((col(name) > 1).cast("int") for name in counters)).alias(
            "duplicate_ids"
        )
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence. Key comparison is null-safe."""
    return lookup_join(
        df, duplicate_keys(df, keys), keys, "left_semi", match_nulls=True
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return a single row with ``duplicate_row_count``: full-row duplicates, excluding first occurrences."""
    num_duplicates = total(col("duplicate_count") - 1)
    return duplicate_keys(df, df.columns).agg(
        num_duplicates.alias("duplicate_row_count")
    )
