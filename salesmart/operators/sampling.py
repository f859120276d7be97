"""Deterministic stratified sampling with a fixed sample size per stratum."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from salesmart.operators.joins import join_groups


def stratified_sample(
    df: DataFrame, stratify_by: str, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement from each stratum, or all rows if it has fewer.

    Returns ``stratify_by``, ``key`` and ``sample_weight``, the number of input rows each sampled row represents.
    Sampling is uniform within a stratum and depends only on the keys and the seed, not on partitioning.

    Each row gets an exponentially distributed score from a hash of its key, and the lowest scores are selected.
    Duplicate keys would share a hash, so they are counted instead, and their lowest scores are generated
    from the spacings between exponential order statistics (Rényi, 1953).
    """
    key_counts = df.groupBy(stratify_by, key).agg(count("*").alias("copies"))
    stratum_counts = key_counts.groupBy(stratify_by).agg(
        F.sum("copies").alias("stratum_rows")
    )

    def draw_exponential_spacing(copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), stratify_by, key, copy_index), 12)
            + 0.5
        ) / 2.0**52
        return -log(uniform) / (col("copies") - copy_index)

    # Prefilter to about this many rows per stratum before sorting. The probability of undersampling is below 1e-20.
    expected_candidates = sample_size + 10 * math.sqrt(sample_size) + 100
    stratum_rows = col("stratum_rows")
    return (
        join_groups(key_counts, stratum_counts, [stratify_by])
        .where(
            -expm1(-draw_exponential_spacing(lit(0))) * stratum_rows
            <= expected_candidates
        )
        .withColumn(
            "copy",
            explode(
                sequence(lit(0), least("copies", lit(sample_size)).cast("int") - 1)
            ),
        )
        .withColumn(
            "ticket",
            F.sum(draw_exponential_spacing(col("copy"))).over(
                Window.partitionBy(stratify_by, key).orderBy("copy")
            ),
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(stratify_by).orderBy("ticket", key)),
        )
        .where(col("place") <= sample_size)
        .select(
            stratify_by,
            key,
            (stratum_rows / least(stratum_rows, lit(sample_size))).alias(
                "sample_weight"
            ),
        )
    )
