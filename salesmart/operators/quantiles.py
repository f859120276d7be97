"""Exact quartiles for groups of any size, and the outlier fences derived from them.

Spark's ``percentile`` merges all of a group's values in one task. Here rows are first aggregated to
one count per distinct value, and values are assigned to narrow buckets (``band``). Bucket totals identify
the buckets containing the target ranks, and only those, at most six per group, are sorted. The sort uses
range partitioning, so a skewed bucket that holds most of the values is still spread across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
)

from salesmart.operators.joins import join_groups
from salesmart.operators.ranking import with_exclusive_running_sum

# Maps each quartile name to its index: the number of quarters of the rows below it.
QUARTERS = {"q1": 1, "median": 2, "q3": 3}

# A bucket spans 0.1% of its values' magnitude, so 38-digit decimals need fewer than 200,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def compute_frequencies(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value`` of a numeric column, per group."""
    non_null_df = df.where(col(column).isNotNull())
    return non_null_df.groupBy(*group_by, col(column).alias("value")).agg(
        count("*").alias("frequency")
    )


def compute_quartiles(
    frequencies: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``q1_x4``, ``median_x4`` and ``q3_x4`` per group from the output of ``compute_frequencies``.

    Quartile p is linearly interpolated at position (n - 1)p of the sorted values. That can require two more
    decimal places than the values have, so the columns store four times the quartile, which is exact.
    Read them with ``quartile_column`` and ``Fences``.
    """
    value = col("value").cast("double")
    bucketed_df = frequencies.withColumn(
        "band", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*group_by)
    bucket_size = col("band_rows")
    target_buckets = (
        bucketed_df.groupBy(*group_by, "band")
        .agg(F.sum("frequency").alias("band_rows"))
        .withColumn(
            "band_start",
            F.sum(bucket_size).over(group_window.orderBy("band")) - bucket_size,
        )
        .withColumn("group_rows", F.sum(bucket_size).over(group_window))
        .where(
            reduce(
                or_,
                (
                    _interpolation_weight(quartile_index, "band_start", "band_rows") > 0
                    for quartile_index in QUARTERS.values()
                ),
            )
        )
    )
    ranked_df = with_exclusive_running_sum(
        join_groups(bucketed_df, target_buckets, [*group_by, "band"]),
        [*group_by, "band"],
        "value",
        "frequency",
        "in_band",
    )
    return compute_quartiles_by_rank(
        ranked_df.withColumn("value_start", col("band_start") + col("in_band")),
        group_by,
    )


def compute_quartiles_by_rank(
    ranked_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute the scaled quartiles from each value's first rank (``value_start``) and group size (``group_rows``)."""
    return ranked_df.groupBy(*group_by).agg(
        *(
            F.sum(
                col("value")
                * _interpolation_weight(quartile_index, "value_start", "frequency")
            ).alias(f"{name}_x4")
            for name, quartile_index in QUARTERS.items()
        )
    )


def with_quartiles(frequencies: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add the group's ``compute_quartiles`` columns to every row of a frequency table."""
    return join_groups(frequencies, compute_quartiles(frequencies, group_by), group_by)


def quartile_column(name: str) -> Column:
    """Return ``q1``, ``median`` or ``q3`` as a double. Requires the ``compute_quartiles`` columns."""
    return col(f"{name}_x4").cast("double") / 4


@dataclass(frozen=True)
class Fences:
    """Tukey's fences, q1 - k * IQR and q3 + k * IQR, multiplied by ``scale`` to keep them exact."""

    scaled_lower: Column
    scaled_upper: Column
    scale: int

    @classmethod
    def of_row(cls, k: float) -> Self:
        """Build fences from each row's ``compute_quartiles`` columns."""
        q1, q3 = col("q1_x4"), col("q3_x4")
        numerator, denominator = Fraction(str(k)).as_integer_ratio()
        margin = (q3 - q1) * numerator
        return cls(
            q1 * denominator - margin, q3 * denominator + margin, 4 * denominator
        )

    @classmethod
    def of_table(cls, quartiles: DataFrame, k: float) -> Self:
        """Build fences from a single-row ``compute_quartiles`` result, as a scalar subquery usable on any table."""
        fences = cls.of_row(k)
        bounds = quartiles.select(
            array(fences.scaled_lower, fences.scaled_upper)
        ).scalar()
        return cls(bounds[0], bounds[1], fences.scale)

    @property
    def lower(self) -> Column:
        """The lower fence as a double."""
        return self.scaled_lower.cast("double") / self.scale

    @property
    def upper(self) -> Column:
        """The upper fence as a double."""
        return self.scaled_upper.cast("double") / self.scale

    def exclude(self, column: str) -> Column:
        """Return a predicate that is true for values strictly outside the fences."""
        scaled_value = col(column) * lit(self.scale).cast("long")
        return (scaled_value < self.scaled_lower) | (scaled_value > self.scaled_upper)


def _interpolation_weight(
    quartile_index: int, start_column: str, count_column: str
) -> Column:
    """Return the interpolation weight, in quarters, of the ``count_column`` rows starting at rank ``start_column``.

    With ranks scaled by four, the quartile covers four consecutive positions; the weight is their overlap with the rows.
    """
    position = (col("group_rows") - 1) * quartile_index
    start = col(start_column) * 4
    end = (col(start_column) + col(count_column)) * 4
    return greatest(least(position + 4, end) - greatest(position, start), lit(0))
