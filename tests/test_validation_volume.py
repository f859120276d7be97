"""Data quality checks and KPIs must keep shuffle volume low because they rerun on every attempt of the daily job."""

import pytest
from salesmart.operators.profiling import duplicate_id_count
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("planned_as_large")


def test_duplicate_id_count_is_exact_for_adjacent_and_boundary_ids(spark):
    duplicate_ids = [None, 0, 1, 7, 8, -1, -8, 2**63 - 1, -(2**63)]
    unique_ids = [2, 9, -2, -9, 2**40, 2**63 - 2]
    ids_df = spark.createDataFrame(
        [(value,) for value in [*duplicate_ids, *unique_ids, *duplicate_ids, 7, 7]],
        "id long",
    )
    assert_rows(duplicate_id_count(ids_df, "id"), [(len(duplicate_ids),)])
    assert_rows(duplicate_id_count(ids_df.distinct(), "id"), [(0,)])
