"""Holdout splits by id or by time, for unbiased model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Prediction horizon of the customer models.
HORIZON_DAYS = 180


def is_held_out(id_col: str, seed: int, num_buckets: int = 5) -> Column:
    """Flag about one in ``num_buckets`` ids by hash, so the split is deterministic and independent of the label."""
    return pmod(xxhash64(id_col, lit(seed)), lit(num_buckets)) == 0


def latest_order_day(orders: DataFrame) -> Column:
    """Return the latest ``order_date`` as a literal, or null if there are no orders. Triggers a Spark job."""
    (latest_date,) = orders.agg(F.max("order_date")).first()
    return lit(latest_date).cast("date")
