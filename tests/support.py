"""Helpers for building small tables and comparing results with SQL run on DuckDB."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from salesmart.operators.lookups import BROADCAST_LIMIT_SETTING
from salesmart.sources.schemas import SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

# Disable broadcast joins so that small test tables are planned like large ones.
NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}


def get_generated_tables_path(scale_factor: str) -> str:
    """Return the generated data path for a scale factor such as ``sf0.001``. Skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of generated tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_order_line(
    order_id,
    line_id,
    product_id,
    total,
    qty=1,
    price=None,
    discount=0,
    modified="2024-01-01",
):
    """Build an ``order_detail`` row. The price defaults to the total."""
    price = round(total or 0, 4) if price is None else price
    return order_id, line_id, product_id, qty, price, discount, total, modified


def product(product_id, name, subcategory_id=None, product_class=None, color=None):
    """Build a ``product`` row."""
    return (
        product_id,
        name,
        f"P-{product_id}",
        color,
        10,
        product_class,
        "U ",
        subcategory_id,
    )


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as a Parquet file. Decimals may be given as numbers and timestamps as ISO strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffle_reads(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list that is filled on exit with the shuffle records read per task, for each stage run in the block."""
    sc = spark.sparkContext._jsc.sc()
    records_by_stage = []

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    yield records_by_stage
    for stage_id in range(first_stage_id, run_marker_stage()):
        tasks = sc.statusStore().taskList(stage_id, 0, 1000)
        task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        records_by_stage.append(
            [
                metrics.get().shuffleReadMetrics().recordsRead()
                for metrics in task_metrics
                if metrics.isDefined()
            ]
        )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written while ``action`` runs."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match ``expected`` in any order, with a rounding tolerance for doubles only."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row


def assert_matches_sql(
    df: DataFrame, folder: str, statement: str, table_names: Iterable[str] = SCHEMAS
) -> None:
    """Assert that column names, types and rows match the result of running ``statement`` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert df.dtypes == [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert_rows(df, expected.fetchall())


def _coerce_value(value, dtype: pa.DataType):
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    return (
        datetime.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_timestamp(dtype)
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point rounding does not affect the order."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)
