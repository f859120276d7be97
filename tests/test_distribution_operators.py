"""Test quartiles, histograms, trimming, ranking and sampling against brute-force reference implementations."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, desc, when

from salesmart.operators.distribution import (
    box_stats,
    histogram,
    iqr_outliers,
    measure_frequencies,
    top_outliers,
)
from salesmart.operators.quantiles import compute_frequencies, compute_quartiles
from salesmart.operators.ranking import with_running_totals
from salesmart.operators.sampling import stratified_sample
from salesmart.operators.trimming import trim_outliers
from salesmart.plans.distributions import (
    repeated_outlier_trimming,
    stratified_fact_sample,
)
from salesmart.plans.marts import fact_sales
from tests.support import assert_rows, collect_sorted_rows, shuffle_reads


def exact_quantile(values, probability):
    ordered = sorted(map(Fraction, values))
    rank, weight = divmod((len(ordered) - 1) * Fraction(probability), 1)
    return (
        ordered[rank]
        + (ordered[min(rank + 1, len(ordered) - 1)] - ordered[rank]) * weight
    )


def reference_trim_outliers(values):
    remaining, passes = list(values), 0
    while True:
        q1, q3 = exact_quantile(remaining, 0.25), exact_quantile(remaining, 0.75)
        inliers = [
            value
            for value in remaining
            if q1 - (q3 - q1) * 3 / 2 <= value <= q3 + (q3 - q1) * 3 / 2
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                passes,
                len(remaining),
                min(remaining),
                max(remaining),
                sum(remaining),
            )
        remaining, passes = inliers, passes + 1


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    millionth = Decimal("0.000001")
    return {
        None: [Decimal(5)],
        "pair": [millionth, 2 * millionth],
        "constant": [Decimal(7)] * 9,
        "long tail": [int(rng.lognormvariate(14, 1.5)) * millionth for _ in range(402)],
        "both signs": [
            Decimal(rng.choice([-900, -1, -1, 0, 0, 0, 1, 1, 40])) for _ in range(99)
        ],
        "one band": [10**15 + rng.randrange(50) ** 3 * millionth for _ in range(60)],
    }


@pytest.fixture
def amounts(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return spark.createDataFrame(rows, "name string, amount decimal(38,6)")


def test_quartiles_are_exact_beyond_double_precision(amounts, groups):
    expected = [
        (name, *(4 * exact_quantile(v, p) for p in (0.25, 0.5, 0.75)))
        for name, v in groups.items()
    ]
    assert_rows(
        compute_quartiles(compute_frequencies(amounts, "amount", ["name"]), ["name"]),
        expected,
    )


def test_quartiles_distribute_dense_value_range_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(2_000_001).select(
        (col("id") * Decimal("0.000001") + Decimal("3000.5")).alias("amount")
    )
    with shuffle_reads(spark) as stages:
        assert_rows(
            compute_quartiles(compute_frequencies(df, "amount")),
            [(4 * 3001, 4 * Decimal("3001.5"), 4 * 3002)],
        )
    assert (
        100_000
        < max(row_count for task_reads in stages for row_count in task_reads)
        < 700_000
    )


@pytest.mark.parametrize(
    "merge_ranges",
    ["true", "false"],
    ids=["groups share a range", "groups span ranges"],
)
def test_trimming_matches_brute_force(amounts, groups, configure, merge_ranges):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": merge_ranges})
    assert_rows(
        trim_outliers(amounts, "amount", "name"),
        [(name, *reference_trim_outliers(values)) for name, values in groups.items()],
    )


def test_fact_sales_trimming_matches_brute_force(spark, any_source):
    revenues = group_by_key(
        fact_sales(spark, any_source).select("product_category", "revenue").collect()
    )
    assert_rows(
        repeated_outlier_trimming(spark, any_source),
        [(name, *reference_trim_outliers(v)) for name, v in revenues.items()],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [(v,) for v in (-2, -1, 2, 2, 3, 4, 4, 7, 8)], "amount int"
    )
    assert_rows(iqr_outliers(df, "amount"), [(-2,), (8,)])
    assert top_outliers(df, "amount", n=3, k=1).collect() == [(8,), (7,), (-1,)]


def test_histogram_and_box_stats_match_numpy_for_doubles(spark):
    values = np.random.default_rng(2).normal(size=500)
    frequencies_df = measure_frequencies(
        spark.createDataFrame(values.tolist(), "double"), ["value"]
    )
    counts, edges = np.histogram(values, 20)
    expected = [("value", n + 1, edges[n], edges[n + 1], counts[n]) for n in range(20)]
    assert_rows(histogram(frequencies_df, 20), expected)
    assert_rows(
        box_stats(frequencies_df).select("q1", "median", "q3"),
        [np.quantile(values, [0.25, 0.5, 0.75])],
    )


def test_histogram_assigns_inner_edge_value_to_upper_bin(spark):
    df = spark.createDataFrame(
        [(Decimal(n) / 10,) for n in range(51)], "amount decimal(38,6)"
    )
    counts_df = histogram(measure_frequencies(df, ["amount"])).select(
        "bin_number", "row_count"
    )
    assert_rows(counts_df, [(n, 2 if n == 50 else 1) for n in range(1, 51)])


def test_histogram_uses_unit_range_for_constant_column(spark):
    frequencies_df = measure_frequencies(
        spark.createDataFrame([(3,), (3,)], "amount int"), ["amount"]
    )
    assert_rows(
        histogram(frequencies_df, 2),
        [("amount", 1, 2.5, 3.0, 0), ("amount", 2, 3.0, 3.5, 2)],
    )


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(
        ((n, 50 if n % 3 == 0 else n * 37 % 101) for n in range(600)),
        key=lambda row: (-row[1], row[0]),
    )
    df = spark.createDataFrame(sorted(rows), "id int, amount int")
    running_totals = list(accumulate(amount for _, amount in rows))
    assert_rows(
        with_running_totals(df, [desc("amount"), "id"], ["amount"]),
        [
            (*row, index + 1, running_totals[index], running_totals[-1])
            for index, row in enumerate(rows)
        ],
    )


def test_stratified_sample_is_representative_subset_of_fact_sales(spark, any_source):
    fact = group_by_key(
        (row.product_category, row) for row in fact_sales(spark, any_source).collect()
    )
    sample = group_by_key(
        (row.product_category, row)
        for row in stratified_fact_sample(spark, any_source).collect()
    )
    assert sample.keys() == fact.keys()
    for category, rows in fact.items():
        sampled_rows = sample[category]
        assert len(sampled_rows) == min(len(rows), 1000)
        assert Counter(row[:-1] for row in sampled_rows) <= Counter(map(tuple, rows))
        assert sum(row.sample_weight for row in sampled_rows) == pytest.approx(
            len(rows)
        )
        for column in ("revenue", "order_date"):
            population, sampled = (
                sorted(row[column] for row in dataset)
                for dataset in (rows, sampled_rows)
            )
            cdf_diffs = [
                bisect_right(population, x) / len(population)
                - bisect_right(sampled, x) / len(sampled)
                for x in population
            ]
            assert max(map(abs, cdf_diffs)) <= 0.08


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).select(
        (col("id") % 2).alias("stratum"), (col("id") % 700).alias("number")
    )
    sampled_rows = collect_sorted_rows(stratified_sample(df, "stratum", "number", 20))
    assert sampled_rows == collect_sorted_rows(
        stratified_sample(df.repartition(3), "stratum", "number", 20)
    )
    assert sampled_rows != collect_sorted_rows(
        stratified_sample(df, "stratum", "number", 20, seed=1)
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    number = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(300_000).select(
        (col("id") % 100).alias("stratum"), number.alias("number")
    )
    counts_df = (
        stratified_sample(df, "stratum", "number", 90)
        .groupBy("stratum")
        .agg(count_if(col("number") == -1))
    )
    duplicate_counts = [count for _, count in counts_df.collect()]
    # Sampling 90 of 3,000 rows, a third of them duplicates, gives a hypergeometric count: mean 30, stddev 4.4.
    assert np.mean(duplicate_counts) == pytest.approx(30, abs=1.5)
    assert np.std(duplicate_counts) == pytest.approx(4.4, abs=1)
