"""Streaming output converges to the batch result regardless of micro-batch boundaries, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from salesmart import load_tables, streaming
from salesmart.sql_definitions import get_sql_definition
from tests.datasets import make_daily_series
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_order_line,
    write_table,
    write_tables,
)


def write_landing_files(source, table_name, folder, *parts):
    """Split a table into three seeded random parts and write the requested ones to a landing folder."""
    table = pq.read_table(f"{source}/{table_name}.parquet")
    shuffled_indices = random.Random(table_name).sample(range(len(table)), len(table))
    folder.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(shuffled_indices[part::3]) if shuffled_indices else table,
            folder / f"{part}.parquet",
        )
    return str(folder)


def delete_last_checkpoint_commit(target_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch's output was written."""
    commits_dir = target_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_stream_join_handles_late_arriving_lines_and_headers(
    spark, any_source, tmp_path
):
    def run_refresh(line_parts, header_parts):
        lines_dir = write_landing_files(
            any_source, "order_detail", tmp_path / "lines", *line_parts
        )
        headers_dir = write_landing_files(
            any_source, "order_header", tmp_path / "headers", *header_parts
        )
        streams = streaming.arriving_rows(spark, lines_dir), streaming.arriving_rows(
            spark, headers_dir, "order_header"
        )
        streaming.refresh_order_lines(*streams, str(tmp_path)).awaitTermination()

    run_refresh([0], [])
    run_refresh([1], [0])
    delete_last_checkpoint_commit(tmp_path)
    run_refresh([], [1, 2])
    run_refresh([2], [])
    assert_matches_sql(
        streaming.read_order_lines(spark, str(tmp_path)),
        any_source,
        get_sql_definition("order_lines"),
    )


def test_correction_updates_or_retracts_revenue_on_arrival(spark, tmp_path):
    tables = load_tables(
        spark, write_tables(tmp_path / "source", **make_daily_series(0, 0))
    )
    steps = [
        (make_order_line(0, 1, 100, 10, modified="2024-03-01"), [(1, 1, 10)]),
        (make_order_line(1, 1, 100, 12, modified="2024-03-03"), [(2, 1, 12)]),
        (make_order_line(0, 1, 100, 99, modified="2024-03-02"), [(2, 1, 12)]),
        (make_order_line(1, 1, 100, 12, qty=0, modified="2024-03-04"), []),
    ]
    for index, (line_version, expected) in enumerate(steps):
        write_table(
            tmp_path / "lines" / f"{index}.parquet", "order_detail", [line_version]
        )
        lines_stream = streaming.arriving_rows(spark, str(tmp_path / "lines"))
        streaming.refresh_corrected_revenue(
            lines_stream, tables, str(tmp_path)
        ).awaitTermination()
        revenue_df = streaming.read_corrected_revenue(spark, str(tmp_path))
        assert_rows(
            revenue_df.selectExpr("day(order_date)", "line_count", "daily_revenue"),
            expected,
        )
