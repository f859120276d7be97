"""Iterative removal of IQR outliers until each group has none left."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.operators.quantiles import (
    Fences,
    compute_frequencies,
    compute_quartiles_by_rank,
)
from salesmart.operators.ranking import with_exclusive_running_sum
from salesmart.sources.scratch import drop_scratch_tables, materialize


def trim_outliers(
    df: DataFrame, column: str, group_by: str, k: float = 1.5
) -> DataFrame:
    """Remove outliers from each group until all remaining rows lie within its recomputed fences.

    Returns ``group_by``, ``row_count``, ``rounds`` (the number of iterations that removed rows), ``kept_rows``,
    ``kept_min``, ``kept_max`` and ``kept_total``.

    The input is read once, aggregated to a count per distinct value and ranked. A group's remaining rows always
    form a contiguous rank range, so each iteration finds the quartiles and new range by aggregation, without sorting.
    """
    frequencies = compute_frequencies(df, column, [group_by])
    ranked_df = materialize(
        with_exclusive_running_sum(
            frequencies, [group_by], "value", "frequency", "rank"
        ),
        "ranked-values",
    )
    ranges = ranked_df.groupBy(group_by).agg(
        F.sum("frequency").alias("row_count"),
        lit(0).alias("rounds"),
        *_retained_row_aggregates()
    )
    ranges = materialize(ranges, "trimmed-ranges")
    for iteration in count():
        # A group has converged once an iteration removes no rows.
        is_active = col("rounds") == iteration
        if ranges.where(is_active).isEmpty():
            drop_scratch_tables(ranked_df)
            return ranges.drop("first_rank")
        trimmed_ranges = _trim_once(
            ranked_df, ranges.where(is_active), group_by, k
        ).unionByName(ranges.where(~is_active))
        previous_ranges = ranges
        ranges = materialize(trimmed_ranges, "trimmed-ranges")
        drop_scratch_tables(previous_ranges)


def _trim_once(
    ranked_df: DataFrame, ranges: DataFrame, group_by: str, k: float
) -> DataFrame:
    remaining_df = (
        lookup_join(ranked_df, ranges, [group_by], "inner", match_nulls=True)
        .where(col("value").between(col("kept_min"), col("kept_max")))
        .withColumns(
            {
                "value_start": col("rank") - col("first_rank"),
                "group_rows": col("kept_rows"),
            }
        )
    )
    inliers = join_groups(
        remaining_df, compute_quartiles_by_rank(remaining_df, [group_by]), [group_by]
    ).where(~Fences.of_row(k).exclude("value"))
    rounds = F.max("rounds") + (F.sum("frequency") < F.max("group_rows")).cast("int")
    return inliers.groupBy(group_by, "row_count").agg(
        rounds.alias("rounds"), *_retained_row_aggregates()
    )


def _retained_row_aggregates() -> list[Column]:
    return [
        F.min("rank").alias("first_rank"),
        F.sum("frequency").alias("kept_rows"),
        F.min("value").alias("kept_min"),
        F.max("value").alias("kept_max"),
        F.sum(col("value") * col("frequency")).alias("kept_total"),
    ]
