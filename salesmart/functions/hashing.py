"""Compact hash keys that replace wide values to reduce shuffle size."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, struct, xxhash64


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, with negligible collision risk across trillions of rows."""
    # xxhash64 skips nulls, so add null flags to distinguish inputs that differ only in null positions.
    hash_inputs = [*columns, *(isnull(column) for column in columns)]
    return struct(
        *(xxhash64(lit(field), *hash_inputs).alias(field) for field in ("high", "low"))
    )
