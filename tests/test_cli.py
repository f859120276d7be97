"""Tests for the CLI, run in-process on the shared Spark session."""

import pytest

from salesmart import load_tables, streaming
from salesmart.cli import EXIT_QUALITY_GATE_FAILED, REPORTS, main
from salesmart.jobs import incremental
from salesmart.sources.database import append_rows, read_table
from tests.datasets import HANDCRAFTED_TABLES, make_daily_series
from tests.support import write_table, write_tables


def run(command, **options):
    return main(
        [*command.split(), *(f"--{name}={value}" for name, value in options.items())]
    )


def test_list_prints_all_reports(capsys):
    assert run("list") == 0
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(REPORTS)


def test_unknown_parameter_error_lists_valid_parameters(spark, hand_made):
    with pytest.raises(SystemExit, match="are: n, k"):
        run("report top_revenue_outliers", source=hand_made, set="limit=3")


def test_categorize_records_unreachable_service_without_failing(
    spark, hand_made, tmp_path
):
    (tmp_path / "service.toml").write_text(
        'url = "made-up-protocol://categorizer.invalid"'
    )
    assert (
        run(
            "categorize",
            source=hand_made,
            service=tmp_path / "service.toml",
            target=tmp_path,
        )
        == 0
    )
    outcomes_df = spark.read.parquet(str(tmp_path / "categorization_outcomes"))
    assert [row.error_kind for row in outcomes_df.collect()] == ["no_reply"] * 3


def test_reads_database_config_from_environment(
    spark, hand_made, database, tmp_path, monkeypatch, capsys
):
    append_rows(load_tables(spark, hand_made).territory, database, "territory")
    monkeypatch.setenv("SALES_DATABASE_URL", database.url)
    (tmp_path / "source.toml").write_text('url = { env = "SALES_DATABASE_URL" }')
    assert run("report dim_territory", source=tmp_path / "source.toml") == 0
    assert "Inland" in capsys.readouterr().out


def test_exit_code_reflects_quality_gate_result(spark, tmp_path):
    source = write_tables(tmp_path / "source", **make_daily_series(100, 1))
    assert run("daily-run", source=source, target=tmp_path, date="2024-03-01") == 0
    assert (
        run("daily-run", source=source, target=tmp_path, date="2024-03-02")
        == EXIT_QUALITY_GATE_FAILED
    )


def test_incremental_commands(spark, hand_made, tmp_path):
    lines_dir = tmp_path / "lines"
    headers_dir = tmp_path / "headers"
    write_table(
        lines_dir / "0.parquet", "order_detail", HANDCRAFTED_TABLES["order_detail"]
    )
    write_table(
        headers_dir / "0.parquet", "order_header", HANDCRAFTED_TABLES["order_header"]
    )
    commands = [
        ("refresh daily_sales", {"source": hand_made}, streaming.read_daily_sales, 4),
        ("pair-lines", {"headers": headers_dir}, streaming.read_order_lines, 10),
        (
            "merge-summary",
            {"source": hand_made, "delivery": 1},
            incremental.read_summary,
            7,
        ),
        ("merge-lines", {"delivery": 1}, incremental.read_current_lines, 10),
    ]
    for i, (command, options, read_output, expected_count) in enumerate(commands):
        target = str(tmp_path / str(i))
        assert run(command, lines=lines_dir, target=target, **options) == 0
        assert read_output(spark, target).count() == expected_count


def test_history_database_keeps_multiple_runs_per_day(spark, tmp_path, database):
    (tmp_path / "history.toml").write_text(f'url = "{database.url}"')
    options = {
        "source": write_tables(tmp_path, **make_daily_series(100)),
        "history-database": tmp_path / "history.toml",
    }
    for hour in (6, 18):
        assert (
            run("daily-run", target=tmp_path, at=f"2024-03-01T{hour:02d}:30", **options)
            == 0
        )
    assert sorted(
        row.run_ts.hour for row in read_table(spark, database, "kpi_history").collect()
    ) == [6, 18]
