"""Test join correctness and skew handling when one hot key or duplicated row makes up a third of the data."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
)

from salesmart import load_tables, models, streaming
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.plans import catalogue, estimates, marts, revenue
from salesmart.sources.schemas import SCHEMAS
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    shuffle_reads,
)


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure({**NO_BROADCAST_CONFIG, "spark.sql.shuffle.partitions": "16"})


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 7, and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") % 1000)
    return spark.range(60_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture(scope="module")
def copies(spark, generated, tmp_path_factory):
    """Write the generated tables with 3,000 duplicates of one order line (a third of all lines) and return the path."""
    output_dir = tmp_path_factory.mktemp("copies")
    tables = load_tables(spark, generated)
    line_df = tables.order_detail.where(
        col("line_id") == marts.fact_sales(spark, tables).first().line_id
    ).limit(1)
    duplicates_df = line_df.withColumn(
        "copy", explode(sequence(lit(1), lit(3000)))
    ).drop("copy")
    tables = tables.replace(
        order_detail=tables.order_detail.union(duplicates_df).repartition(8)
    )
    for name in SCHEMAS:
        getattr(tables, name).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, rows, how, match_nulls):
    lookup_df = spark.createDataFrame(
        [(key, str(key)) for key in [None, *range(1, 500, 2)]], "key int, name string"
    )
    salted_df = lookup_join(rows, lookup_df, ["key"], how, match_nulls=match_nulls)
    plain_df = (
        join_groups(rows, lookup_df, ["key"], how)
        if match_nulls
        else rows.join(lookup_df, "key", how)
    )
    assert "_salt" in get_physical_plan(salted_df)
    assert salted_df.columns == plain_df.columns
    assert collect_sorted_rows(
        salted_df.groupBy(*plain_df.columns).count()
    ) == collect_sorted_rows(plain_df.groupBy(*plain_df.columns).count())


def test_lookup_distributes_duplicate_and_null_keys_without_aqe(spark, rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = lookup_join(rows, spark.range(1000).toDF("key"), ["key"])
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 10_000
    )


def test_aqe_splits_skewed_join_to_aggregate(rows, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_groups(
        rows.withColumn("payload", rand(1)), rows.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_fact_preserves_predicate_pushdown_and_column_pruning(
    spark, copies, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        marts.fact_sales(spark, copies).where("customer_id = 5").select("revenue")
    )
    assert "_salt" in plan
    assert "EqualTo(customer_id,5)" in plan
    assert "GreaterThan(order_qty,0)" in plan
    assert "unit_price" not in plan


@pytest.mark.parametrize("column", ["order_id", "product_id"])
def test_salted_fact_pushes_filter_down_to_order_detail_scan(
    spark, copies, configure, column
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(marts.fact_sales(spark, copies).where(col(column) == 5))
    assert "_salt" in plan
    assert re.search(
        rf"order_detail.parquet.*PushedFilters: .*EqualTo\({column},5\)", plan
    )


def max_task_share(stages):
    """Return the largest per-task fraction of shuffle reads among stages that read roughly all order lines."""
    return max(
        max(task_reads) / sum(task_reads)
        for task_reads in stages
        if sum(task_reads) > 5000
    )


def test_streaming_fact_distributes_duplicates_across_tasks(
    spark, copies, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    line_stream = streaming.arriving_rows(spark, f"{copies}/order_detail.parquet")
    with shuffle_reads(spark) as stages:
        streaming.refresh_fact_sales(
            line_stream, load_tables(spark, copies), str(tmp_path)
        ).awaitTermination()
    assert max_task_share(stages) <= 0.15


@pytest.mark.parametrize(
    "report",
    [
        catalogue.match_unmapped_products,
        estimates.approx_best_sellers,
        models.product_category_classifier,
        models.upsell_recommendations,
    ],
)
def test_non_sql_reports_match_with_and_without_broadcast_joins(
    spark, copies, configure, report
):
    shuffle_join_rows = report(spark, copies).collect()
    configure(dict.fromkeys(NO_BROADCAST_CONFIG, str(10 << 20)))
    assert_rows(report(spark, copies), shuffle_join_rows)
