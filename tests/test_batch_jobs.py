"""Tests for batch jobs: publishing, exporting, profiling, quarantining and incremental merges."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, pmod, xxhash64

from salesmart import jobs, load_tables
from salesmart.jobs import incremental
from salesmart.plans.marts import fact_sales
from salesmart.sql_definitions import get_sql_definition
from tests.datasets import make_daily_series
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_order_line,
    collect_sorted_rows,
    write_tables,
)


def test_profile_writes_detail_tables(spark, awkward, tmp_path):
    jobs.fact_exploration_profile(spark, awkward, str(tmp_path))
    outputs = {
        folder.name: spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()
    }
    query_names = {
        "histograms": "fact_histograms",
        "box_stats": "fact_box_stats",
        "top_outliers": "top_revenue_outliers",
        "category_counts": "category_line_counts",
        "repeated_order_products": "duplicate_order_product_rows",
        "summary": "fact_exploration_profile",
    }
    for output_name, query_name in query_names.items():
        assert_matches_sql(
            outputs[output_name], awkward, get_sql_definition(query_name)
        )
    assert outputs["preview"].intersectAll(fact_sales(spark, awkward)).count() == 5


def test_quarantine_preserves_all_lines_and_rerun_overwrites_both_outputs(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for source in awkward, write_tables(
        tmp_path / "clean", **make_daily_series(10, 20)
    ):
        jobs.defective_line_quarantine(spark, source, str(tmp_path))
        checked_df = spark.read.parquet(str(tmp_path / "checked_lines"))
        assert collect_sorted_rows(
            checked_df.drop("reasons", "verdict")
        ) == collect_sorted_rows(load_tables(spark, source).order_detail)


def assign_batch_number(lines_df):
    return pmod(xxhash64(*lines_df.columns), lit(3)).cast("int")


def test_summary_matches_full_recompute_with_out_of_order_batches(
    spark, any_source, tmp_path
):
    tables = load_tables(spark, any_source)
    batches = [
        tables.order_detail.where(assign_batch_number(tables.order_detail) == batch_id)
        for batch_id in range(3)
    ]
    merge_results = [
        incremental.merge_into_summary(batches[n], n, tables, str(tmp_path))
        for n in (2, 0, 1, 0)
    ]
    assert merge_results == [True, True, True, False]

    fact_dfs = [
        fact_sales(spark, tables.replace(order_detail=batches[n])).withColumn(
            "n", lit(n)
        )
        for n in range(3)
    ]
    recomputed_df = (
        fact_dfs[0]
        .union(fact_dfs[1])
        .union(fact_dfs[2])
        .groupBy("order_date", "product_category")
        .agg(count("*"), count_distinct("order_id"), F.sum("revenue"), F.max("n"))
    )
    assert_rows(incremental.read_summary(spark, str(tmp_path)), recomputed_df.collect())


def test_upsert_keeps_latest_version_of_each_line(spark, any_source, tmp_path):
    lines_df = load_tables(spark, any_source).order_detail
    # The last batch replays the first under a new batch ID.
    for batch_id, bucket in enumerate((1, 2, 0, 1)):
        incremental.merge_line_versions(
            lines_df.where(assign_batch_number(lines_df) == bucket),
            batch_id,
            str(tmp_path),
        )
    current_df = incremental.read_current_lines(spark, str(tmp_path))
    assert_matches_sql(current_df, any_source, get_sql_definition("current_lines"))


def test_upsert_ignores_stale_versions_and_preserves_unrelated_lines(spark, tmp_path):
    batches = [
        [
            make_order_line(1, 1, 100, 5, modified="2024-02-01"),
            make_order_line(1, 2, 100, 6),
            make_order_line(1, 10**12, 100, 7),
        ],
        [
            make_order_line(1, 1, 100, 999, modified="2024-01-01"),
            make_order_line(1, 2, None, None, modified="2024-03-01"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        lines_df = load_tables(
            spark, write_tables(tmp_path / str(batch_id), order_detail=rows)
        ).order_detail
        incremental.merge_line_versions(lines_df, batch_id, str(tmp_path))
    current_df = incremental.read_current_lines(spark, str(tmp_path))
    assert_rows(
        current_df.select("line_id", "line_total"), [(1, 5), (2, None), (10**12, 7)]
    )


def test_sparse_upsert_writes_only_incoming_lines(spark, generated, tmp_path):
    lines_df = load_tables(spark, generated).order_detail
    sparse_df = lines_df.where(xxhash64("line_id") % 100 == 0)
    for batch_id, batch_df in enumerate((lines_df, sparse_df)):
        incremental.merge_line_versions(batch_df, batch_id, str(tmp_path))
    written_df = spark.read.parquet(str(max(tmp_path.glob("batches/*/current_lines"))))
    assert written_df.count() == sparse_df.select("line_id").distinct().count()
