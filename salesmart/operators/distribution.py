"""Histograms, box plot statistics and IQR-based outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from salesmart.operators.quantiles import (
    QUARTERS,
    Fences,
    compute_frequencies,
    quartile_column,
    compute_quartiles,
)
from salesmart.sources.scratch import materialize


def measure_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the frequency of each ``value`` in each column (``measure_name``) in a single scan."""
    measures = df.unpivot([], list(columns), "measure_name", "value")
    return materialize(
        compute_frequencies(measures, "value", ["measure_name"]), "measure-frequencies"
    )


def histogram(frequencies: DataFrame, bins: int = 50) -> DataFrame:
    """Compute equal-width bins from min to max for each measure in ``measure_frequencies``, including empty bins.

    Returns ``measure_name``, ``bin_number`` (1-based), ``lower_edge``, ``upper_edge`` and ``row_count``.
    Each bin includes its lower edge, and the last also includes its upper edge. The range of a constant measure
    is padded by 0.5 on each side. Integers and decimals are assigned to bins without rounding.
    """
    low, high = F.min("value"), F.max("value")
    padding = when(low == high, expr("0.5")).otherwise(0)
    ranges = frequencies.groupBy("measure_name").agg(
        (low - padding).alias("start"), (high - low + 2 * padding).alias("span")
    )

    scaled_offset = (col("value") - col("start")) * bins
    if isinstance(frequencies.schema["value"].dataType, DoubleType | FloatType):
        bin_index = floor(scaled_offset / col("span"))
    else:
        bin_index = call_function("div", scaled_offset, col("span"))
    # Safe to broadcast: one row per measure.
    binned_df = frequencies.join(broadcast(ranges), "measure_name").select(
        *ranges.columns,
        least(bin_index + 1, lit(bins)).cast("int").alias("bin_number"),
        "frequency",
    )
    all_bins = ranges.select("*", explode(sequence(lit(1), lit(bins))), lit(0))

    def compute_bin_edge(edge_index: Column) -> Column:
        return (col("start") * bins + col("span") * edge_index).cast("double") / bins

    return (
        binned_df.union(all_bins)
        .groupBy(*ranges.columns, "bin_number")
        .agg(
            compute_bin_edge(col("bin_number") - 1).alias("lower_edge"),
            compute_bin_edge(col("bin_number")).alias("upper_edge"),
            F.sum("frequency").alias("row_count"),
        )
        .drop("start", "span")
    )


def box_stats(frequencies: DataFrame, k: float = 1.5) -> DataFrame:
    """Compute exact quartiles, ``iqr``, fences, whiskers and ``outlier_count`` per measure in ``measure_frequencies``.

    Whiskers end at the most extreme values within the fences, but never inside the box.
    """
    fences = Fences.of_row(k)
    inlier_value = when(~fences.exclude("value"), col("value").cast("double"))
    quartiles = compute_quartiles(frequencies, ["measure_name"])
    return (
        # Safe to broadcast: one row per measure.
        frequencies.join(broadcast(quartiles), "measure_name")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier_value).alias("lowest"),
            F.max(inlier_value).alias("highest"),
            F.sum(when(inlier_value.isNull(), col("frequency")).otherwise(0)).alias(
                "outlier_count"
            ),
        )
        .select(
            "measure_name",
            *(quartile_column(name).alias(name) for name in QUARTERS),
            *_iqr_columns(fences),
            least("lowest", quartile_column("q1")).alias("whisker_low"),
            greatest("highest", quartile_column("q3")).alias("whisker_high"),
            "outlier_count",
        )
    )


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Return one row of ``q1``, ``q3``, ``iqr``, ``lower_fence`` and ``upper_fence``, all null if there are no values."""
    quartiles = compute_quartiles(compute_frequencies(df, column))
    return quartiles.select(
        quartile_column("q1").alias("q1"),
        quartile_column("q3").alias("q3"),
        *_iqr_columns(Fences.of_row(k)),
    )


def iqr_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Return the rows whose value is strictly outside the IQR fences of the whole column."""
    return df.where(
        Fences.of_table(compute_quartiles(compute_frequencies(df, column)), k).exclude(
            column
        )
    )


def top_rows(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows by ``column``, breaking ties by the other columns (ascending, nulls first)."""
    return df.orderBy(
        desc(column), *(name for name in df.columns if name != column)
    ).limit(n)


def top_outliers(df: DataFrame, column: str, n: int = 10, k: float = 1.5) -> DataFrame:
    """Return the ``n`` outliers with the highest values."""
    return top_rows(iqr_outliers(df, column, k), column, n)


def _iqr_columns(fences: Fences) -> list[Column]:
    iqr = quartile_column("q3") - quartile_column("q1")
    return [
        iqr.alias("iqr"),
        fences.lower.alias("lower_fence"),
        fences.upper.alias("upper_fence"),
    ]
