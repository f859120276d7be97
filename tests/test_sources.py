"""Tests for schema validation, file and JDBC sources, the batch store and scratch storage."""

import csv
import io
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from salesmart import Database, SalesTables, load_tables
from salesmart.plans.marts import line_product_attributes
from salesmart.plans.revenue import revenue_trends
from salesmart.sources import batch_store, task_files
from salesmart.sources.batch_store import (
    BatchStore,
    KeyedTable,
    AppendOnlyTable,
    SnapshotTable,
)
from salesmart.sources.database import append_rows, read_query, read_table
from salesmart.sources.schemas import SchemaMismatch
from salesmart.sources.scratch import (
    drop_scratch_tables,
    materialize,
    create_scratch_folder,
)
from tests.datasets import HANDCRAFTED_TABLES
from tests.support import assert_rows, collect_sorted_rows


def cast_for_derby(lines_df):
    """Cast line_total to fit Derby's maximum decimal precision of 31 digits."""
    return lines_df.withColumn("line_total", col("line_total").cast("decimal(31,6)"))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda lines: lines.drop_columns("line_total"), "line_total is missing"),
        (
            lambda lines: lines.set_column(
                3, "order_qty", lines["order_qty"].cast("string")
            ),
            "order_qty is string",
        ),
    ],
)
def test_rejects_schema_mismatch_in_later_part_file(
    spark, hand_made, tmp_path, change, complaint
):
    lines = pq.read_table(f"{hand_made}/order_detail.parquet")
    table_dir = tmp_path / "a source" / "order_detail.parquet"
    table_dir.mkdir(parents=True)
    for index, part in enumerate([lines, change(lines), lines]):
        pq.write_table(part, table_dir / f"part-{index}.parquet")
    with pytest.raises(
        SchemaMismatch, match=f"order_detail: column {complaint}.*part-1"
    ):
        load_tables(spark, table_dir.parent).order_detail


def test_rejects_schema_mismatch_in_partition_file_added_after_first_read(
    spark, hand_made, tmp_path
):
    lines = pq.read_table(f"{hand_made}/order_detail.parquet")
    partition_dir = tmp_path / "order_detail.parquet" / "load=1"
    partition_dir.mkdir(parents=True)
    pq.write_table(lines, partition_dir / "early.parquet")
    assert load_tables(spark, tmp_path).order_detail.count() == len(lines)
    pq.write_table(lines.drop_columns("line_total"), partition_dir / "late.parquet")
    with pytest.raises(
        SchemaMismatch, match="order_detail: column line_total is missing.*late"
    ):
        load_tables(spark, tmp_path).order_detail


def test_files_only_spark_can_open_are_validated_at_scan_time(
    spark, hand_made, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "can_open", lambda _: False)
    products = pq.read_table(f"{hand_made}/product.parquet")
    table_dir = tmp_path / "product.parquet"
    table_dir.mkdir()
    pq.write_table(products, table_dir / "whole.parquet")
    assert_rows(
        load_tables(spark, tmp_path).product,
        load_tables(spark, hand_made).product.collect(),
    )
    pq.write_table(products.drop_columns("color"), table_dir / "broken.parquet")
    with pytest.raises(Exception, match="product: column color is missing in .*broken"):
        load_tables(spark, tmp_path).product.count()


def test_required_column_can_be_a_partition_column(spark, hand_made, tmp_path):
    headers_df = load_tables(spark, hand_made).order_header
    headers_df.write.partitionBy("territory_id").parquet(
        str(tmp_path / "order_header.parquet")
    )
    assert_rows(load_tables(spark, tmp_path).order_header, headers_df.collect())


def test_narrower_types_are_widened_and_extra_columns_dropped(spark):
    raw_df = spark.sql(
        "SELECT 'x' note, 3 territory_id, 2Y CUSTOMER_ID, DATE '2024-05-06' order_date, 1 order_id"
    )
    headers_df = SalesTables.of(order_header=raw_df).order_header
    assert [dtype for _, dtype in headers_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "bigint",
        "bigint",
    ]
    assert_rows(headers_df, [(1, datetime(2024, 5, 6), 2, 3)])


def test_timezone_aware_timestamps_in_files_are_read_as_utc(
    spark, hand_made, tmp_path, configure
):
    headers_df = load_tables(spark, hand_made).order_header
    tz_aware_df = headers_df.withColumn(
        "order_date", col("order_date").cast("timestamp")
    )
    tz_aware_df.write.parquet(str(tmp_path / "order_header.parquet"))
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_rows(load_tables(spark, tmp_path).order_header, headers_df.collect())


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_detail"):
        revenue_trends(spark, tmp_path)


@pytest.mark.parametrize(
    ("connections", "key"),
    [(1, "order_id"), (4, "order_id"), (5, "product_id"), (4, None)],
)
def test_jdbc_read_matches_source_for_any_partitioning(
    spark, awkward, database, configure, connections, key
):
    lines_df = load_tables(spark, awkward).order_detail
    append_rows(cast_for_derby(lines_df), database, "lines")
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    extracted_df = read_table(
        spark,
        Database(database.url, connections=connections),
        "lines",
        key and f'"{key}"',
    )
    assert_rows(extracted_df, lines_df.collect())
    assert extracted_df.rdd.getNumPartitions() == (connections if key else 1)


def test_jdbc_partitions_are_balanced_despite_outlier_keys(spark, database):
    keys_df = (
        spark.range(-500, 3500)
        .union(spark.range(10**15, 10**15 + 3))
        .union(spark.sql("SELECT NULL"))
    )
    append_rows(keys_df, database, "sparse")
    extracted_df = read_table(
        spark, Database(database.url, connections=4), "sparse", '"id"'
    )
    partition_sizes = [
        count
        for _, count in extracted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4004
    assert max(partition_sizes) <= 1300


def test_query_is_pushed_down_and_allows_empty_result(spark, database):
    append_rows(spark.range(5), database, "numbers")
    # Spark SQL does not support FETCH FIRST, so this query can only succeed in the database.
    assert_rows(
        read_query(
            spark,
            database,
            'SELECT * FROM numbers ORDER BY "id" DESC FETCH FIRST ROW ONLY;',
        ),
        [(4,)],
    )
    assert_rows(
        read_query(
            spark, database, 'SELECT * FROM numbers WHERE "id" < 0 -- none', '"id"'
        ),
        [],
    )


def test_join_query_is_read_in_parallel_without_rewriting_sql(spark, awkward, database):
    tables = load_tables(spark, awkward)
    append_rows(cast_for_derby(tables.order_detail), database, "lines")
    append_rows(tables.product, database, "products")
    query = 'SELECT "line_id", "product_name" FROM lines LEFT JOIN products USING ("product_id")'
    extracted_df = read_query(spark, database, query, '"line_id"', key_table="lines")
    assert extracted_df.rdd.getNumPartitions() == database.connections
    assert_rows(
        extracted_df,
        line_product_attributes(spark, tables).select(*extracted_df.columns).collect(),
    )


def test_reports_support_custom_database_table_and_column_names(
    spark, hand_made, database
):
    tables = load_tables(spark, hand_made)
    append_rows(
        tables.order_header.toDF("NR", "PLACED", "BUYER", "REGION"), database, "orders"
    )
    lines_df = cast_for_derby(tables.order_detail)
    append_rows(
        lines_df.toDF(*map(str.upper, lines_df.columns)), database, "order_detail"
    )
    header_query = "SELECT nr order_id, placed order_date, buyer customer_id, region territory_id FROM orders"
    source = Database(database.url, queries={"order_header": header_query})
    assert collect_sorted_rows(revenue_trends(spark, source)) == collect_sorted_rows(
        revenue_trends(spark, hand_made)
    )


def test_jdbc_timestamp_read_requires_utc_jvm_timezone(spark, database):
    query = "SELECT * FROM (VALUES TIMESTAMP('2024-01-31 23:30:00.123456')) AS orders (placed)"
    assert_rows(
        read_query(spark, database, query),
        [(datetime(2024, 1, 31, 23, 30, 0, 123456),)],
    )
    timezone_cls = spark._jvm.java.util.TimeZone
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/Los_Angeles"))
    try:
        with pytest.raises(RuntimeError, match="TZ=UTC"):
            read_query(spark, database, query)
    finally:
        timezone_cls.setDefault(timezone_cls.getTimeZone("UTC"))


def test_database_repr_omits_credentials():
    # These credentials are made up for the test.
    assert "made-up" not in repr(
        Database("jdbc:example://host;password=made-up", {"password": "made-up"})
    )


LATEST = SnapshotTable("latest", "id long")
EVERYTHING = AppendOnlyTable("everything", "id long")


def make_batch_writer(df):
    return lambda batch: [batch.write(table, df) for table in (LATEST, EVERYTHING)]


def test_batch_apply_is_atomic_and_idempotent(spark, tmp_path):
    def fail_after_write(batch):
        make_batch_writer(spark.range(50, 60))(batch)
        raise InterruptedError

    store = BatchStore(spark, str(tmp_path))
    assert store.apply("2024/01-a", make_batch_writer(spark.range(2)))
    with pytest.raises(InterruptedError):
        store.apply("b", fail_after_write)
    assert (
        collect_sorted_rows(store.read(LATEST))
        == collect_sorted_rows(store.read(EVERYTHING))
        == [(0,), (1,)]
    )

    assert store.apply("b", make_batch_writer(spark.range(2, 3)))
    assert not store.apply("2024/01-a", make_batch_writer(spark.range(2)))
    assert_rows(store.read(LATEST), [(2,)])
    assert_rows(store.read(EVERYTHING), [(0,), (1,), (2,)])


def test_batch_is_not_committed_on_write_conflict(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another writer"):
        store.apply(
            "slow", lambda _: store.apply("fast", make_batch_writer(spark.range(1)))
        )
    assert_rows(store.read(EVERYTHING), [(0,)])


def test_compaction_limits_number_of_paths_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_store, "_MERGE_EVERY", 3)
    keyed_table = KeyedTable("keyed", "id long, version int", key="id")
    store = BatchStore(spark, str(tmp_path))
    path_counts = []
    for batch_id in range(13):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "version", lit(batch_id)
        )
        store.apply(
            batch_id,
            lambda batch: [
                batch.write(table, batch_df) for table in (keyed_table, EVERYTHING)
            ],
        )
        path_counts.append(len(store.current_paths(keyed_table)))
    assert path_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert_rows(store.read(keyed_table), [(key, min(key, 12)) for key in range(14)])
    assert_rows(store.read(keyed_table, spark.range(8, 10)), [(8, 8), (9, 9)])
    assert_rows(store.read(EVERYTHING), [(key,) for key in [*range(13), *range(1, 14)]])


def test_drop_scratch_tables_preserves_source_tables(spark, hand_made):
    scratch_df = materialize(spark.range(3), "test")
    source_df = load_tables(spark, hand_made).product
    scratch_file, source_file = (
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (scratch_df, source_df)
    )
    drop_scratch_tables(scratch_df, source_df)
    assert (scratch_file.exists(), source_file.exists()) == (False, True)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (scratch_file,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "test")
