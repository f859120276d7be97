"""Test that packed joins, which batch rows into blocks to reduce shuffle size, match plain joins."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from salesmart.operators import packing
from salesmart.operators.lookups import BROADCAST_LIMIT_SETTING, lookup_join
from salesmart.plans.marts.star_schema import build_marts, fact_sales
from salesmart.sql_definitions import get_sql_definition
from tests.datasets import EDGE_CASE_NAMES
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("planned_as_large")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_packed_join_matches_plain_join(spark, monkeypatch, configure, how):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 1000)
    amounts = [None, Decimal("-0.000001"), Decimal("9" * 32 + ".999999")]
    df = spark.createDataFrame(
        [
            (
                amounts[n % 3],
                n % 41 or None,
                date(1500 + n % 2, 3, 1),
                datetime(2024, 3, 31, 2),
            )
            for n in range(400)
        ],
        "amount decimal(38,6), key long, day date, moment timestamp_ntz",
    )
    lookup_rows = [
        (None, "no key"),
        (3, "second match"),
        (99, "unused"),
        *enumerate(EDGE_CASE_NAMES),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, name string")
    for left_df, right_df in (
        (df, lookup_df),
        (df, lookup_df.limit(0)),
        (df.limit(0), lookup_df),
    ):
        packed_df = packing.packed_join(left_df, right_df, ["key"], how, 16)
        plain_df = left_df.join(right_df, "key", how)
        assert packed_df.dtypes == plain_df.dtypes
        assert_rows(packed_df, plain_df.collect())


def test_packed_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        packing.packed_join(
            spark.range(3), spark.sql("SELECT 1 AS id"), ["id"], "left", 4
        )


def test_packed_lookup_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(32_000, numPartitions=16).select(lit(7).cast("long").alias("id"))
    joined_df = lookup_join(df, spark.range(100), ["id"], "inner", tasks=8, packed=True)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert "MapInArrow" in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 16_000


@pytest.mark.parametrize("broadcast_limit", ["0", "2000"])
def test_packed_fact_matches_sql_with_and_without_hot_product_broadcast(
    spark, busy, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    fact_df = build_marts(spark, busy, packed=True)["vw_fact_sales"]
    assert "MapInArrow" in get_physical_plan(fact_df)
    assert_matches_sql(fact_df, busy, get_sql_definition("fact_sales"))
