"""Test that incremental jobs avoid unnecessary data movement regardless of batch size."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from salesmart import load_tables, streaming
from salesmart.jobs import incremental
from salesmart.operators import sieves
from salesmart.sql_definitions import get_sql_definition
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    make_order_line,
    get_physical_plan,
    collect_sorted_rows,
    write_table,
    write_tables,
)


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure(NO_BROADCAST_CONFIG)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_write = type(spark.range(0)).write
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write.fget(df)
    )
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    return plans


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "_WORDS", words)
    df = spark.range(-500, 500).select(nullif("id", lit(1)).alias("key"))
    keys_df = df.where("key % 7 = 0 OR key IS NULL")
    candidates_df, unmatched_df = sieves.split_by_bloom_filter(
        df, sieves.build_bloom_filter(keys_df, "key"), "key"
    )
    assert set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)


def test_merge_only_compares_lines_with_multiple_versions(spark, tmp_path, monkeypatch):
    corrections = [
        make_order_line(2, line_id, 100, 7, modified="2024-02-01")
        for line_id in (3, 1500)
    ]
    originals = [
        make_order_line(1 + line_id // 1000, line_id, 100, 5) for line_id in range(2000)
    ]
    source = write_tables(tmp_path / "source", order_detail=originals + corrections)
    target = str(tmp_path / "target")
    compared_counts = []
    deduplicate = incremental.newest_versions
    monkeypatch.setattr(
        incremental,
        "newest_versions",
        lambda df, *args: compared_counts.append(df.count()) or deduplicate(df, *args),
    )
    for order_id in 1, 2:
        batch_df = load_tables(spark, source).order_detail.where(
            col("order_id") == order_id
        )
        incremental.merge_line_versions(batch_df, order_id, target)
    assert compared_counts == [0, 4]
    assert_matches_sql(
        incremental.read_current_lines(spark, target),
        source,
        get_sql_definition("current_lines"),
    )


def test_correction_batch_scans_headers_once(spark, tmp_path, written_plans):
    source = write_tables(tmp_path / "source", order_header=[(1, "2024-01-01", 1, 1)])
    for batch_id in range(2):
        write_table(
            tmp_path / "lines" / f"{batch_id}.parquet",
            "order_detail",
            [make_order_line(1, 1, 100, 5 + batch_id)],
        )
    line_stream = streaming.arriving_rows(
        spark, str(tmp_path / "lines"), max_batch_bytes=1
    )
    streaming.refresh_corrected_revenue(
        line_stream, load_tables(spark, source), str(tmp_path)
    ).awaitTermination()
    assert (
        "".join(written_plans).count("struct<order_id:bigint,order_date:timestamp_ntz>")
        == 2
    )
    assert collect_sorted_rows(
        streaming.read_corrected_revenue(spark, str(tmp_path)).drop("order_date")
    ) == [(1, 1, 6)]


def test_matched_and_pending_lines_are_written_in_one_pass(
    spark, tmp_path, written_plans
):
    write_table(
        tmp_path / "lines" / "0.parquet",
        "order_detail",
        [make_order_line(1, 1, 100, 5), make_order_line(2, 2, 100, 6)],
    )
    write_table(
        tmp_path / "headers" / "0.parquet", "order_header", [(1, "2024-01-01", 9, 1)]
    )
    line_stream = streaming.arriving_rows(spark, str(tmp_path / "lines"))
    header_stream = streaming.arriving_rows(
        spark, str(tmp_path / "headers"), "order_header"
    )
    streaming.refresh_order_lines(
        line_stream, header_stream, str(tmp_path)
    ).awaitTermination()
    # Expect one write each for the headers, the pending order IDs and the order lines.
    assert len(written_plans) == 3
    assert collect_sorted_rows(
        streaming.read_order_lines(spark, str(tmp_path)).select(
            "order_id", "customer_id"
        )
    ) == [(1, 9)]
    pending_df = spark.read.parquet(str(tmp_path / "batches" / "*" / "waiting_lines"))
    assert collect_sorted_rows(pending_df.select("order_id", "line_total")) == [(2, 6)]
    assert "modified_date" not in pending_df.columns
