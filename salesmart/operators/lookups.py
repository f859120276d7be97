"""Skew-resistant joins to lookup tables of any size that have few rows per key.

A table within the size limit is broadcast. A larger one is shuffled, with hot keys salted. Adaptive query
execution (AQE) alone is not enough: it detects skew by compressed size, and large numbers of identical
rows compress to almost nothing.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from salesmart.operators.joins import join_groups
from salesmart.operators.packing import MAX_BUCKETS, packed_join
from salesmart.operators.partitioning import estimate_partitions, maybe_repartition

# Session config key for the broadcast threshold, in bytes on disk.
BROADCAST_LIMIT_SETTING = "spark.salesmart.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 10 << 20

# Caps both the number of salted keys and the salt values per key. Milder skew is left to AQE.
_MAX_SALTS = 1000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10

# Sample fraction for estimating lookup key frequencies, and the assumed on-disk size of a lookup row.
_USAGE_SAMPLE_FRACTION = 0.05
_BYTES_PER_ROW = 40

_SOURCE, _SALT = "_salt_source", "_salt"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    key_source: DataFrame | None = None,
    match_nulls: bool = False,
    tasks: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Perform a skew-resistant ``rows.join(lookup_df, keys, how)``. Supports inner, left, semi and anti joins.

    Hot key detection scans the key columns. ``key_source`` is an optional DataFrame that has the same
    hot keys as ``rows`` and is cheaper to scan. ``match_nulls`` enables null-safe key equality.
    ``tasks`` sets the partition count of a shuffle join. For an inner or left shuffle join whose rows and
    columns will all be read, ``packed`` allows using ``packed_join`` to reduce the shuffle size.
    """
    join = join_groups if match_nulls else DataFrame.join
    if fits_broadcast(lookup_df):
        return join(rows, broadcast(lookup_df), list(keys), how)

    def shuffle_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        if packed and tasks and not match_nulls:
            num_buckets = estimate_partitions(lookup_df) or _shuffle_partitions(
                lookup_df
            )
            if num_buckets <= MAX_BUCKETS:
                return packed_join(left, right, join_keys, how, num_buckets)
        return join(
            left, maybe_repartition(right, tasks, *join_keys), list(join_keys), how
        )

    is_hot_key = has_hot_key(rows, keys, key_source)
    if is_hot_key is None:
        return shuffle_join(rows, lookup_df, *keys)

    # Salted keys are hash-partitioned, so an even distribution needs several salt values per partition.
    num_salts = min(8 * _shuffle_partitions(rows), _MAX_SALTS)
    salt = when(is_hot_key, pmod(_SOURCE, lit(num_salts)).cast("int")).otherwise(0)
    salted_df = with_salt_source(rows).select(*rows.columns, salt.alias(_SALT))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    )
    return shuffle_join(salted_df, replicated_df, *keys, _SALT).drop(_SALT)


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], key_source: DataFrame | None = None
) -> Column | None:
    """Return a non-nullable predicate matching rows whose key would skew a partition, or None if no key would."""
    partitions = min(_shuffle_partitions(rows), _MAX_SALTS // 2)
    hashes = _hot_key_hashes(
        rows if key_source is None else key_source, tuple(keys), partitions
    )
    return (
        xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys)).isin(
            *hashes
        )
        if hashes
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, which is based on file sizes, is within the broadcast threshold."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _broadcast_limit(df)


def select_broadcast_subset(
    lookup_df: DataFrame, rows: DataFrame, key: str
) -> DataFrame | None:
    """Return a roughly broadcast-sized subset of ``lookup_df`` with the most frequent keys in a sample of ``rows``.

    Returns None if no rows fit the threshold. Materialize the result if multiple steps need to see the same keys.
    """
    max_rows = _broadcast_limit(lookup_df) // _BYTES_PER_ROW
    if max_rows <= 0:
        return None
    key_counts = (
        rows.select(key).sample(_USAGE_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    return lookup_df.join(
        broadcast(key_counts.orderBy(desc("count"), key).limit(max_rows)),
        key,
        "left_semi",
    )


def with_salt_source(rows: DataFrame, salt_source: Column | None = None) -> DataFrame:
    """Add the column that salts are derived from. It must distinguish duplicate rows and be stable across retries.

    Rows read directly from files use a hash of the file name and row index, which preserves predicate
    pushdown, so call this before a chain of lookups. Other rows fall back to their partition ID.
    """
    if _SOURCE in rows.columns:
        return rows
    if salt_source is None:
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        salt_source = (
            position_hash if _has_file_row_index(rows) else spark_partition_id()
        )
    return rows.withColumn(_SOURCE, salt_source)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _has_file_row_index(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    metadata = plan.getMetadataAttributeByNameOpt("_metadata")
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.children().isEmpty()
        and metadata.isDefined()
        and "row_index" in metadata.get().dataType().sql()
    )


@lru_cache(maxsize=32)
def _hot_key_hashes(
    rows: DataFrame, keys: tuple[str, ...], partitions: int
) -> tuple[int, ...]:
    """Return hashes of keys that would fill half a partition (at most ``2 * partitions``). Misses only affect speed."""
    hashes = rows.select(xxhash64(*keys).alias("key"))
    # If the sample is too small to detect hot keys reliably, the table is small enough for a full count.
    for df in (hashes.sample(_SAMPLE_FRACTION, seed=0), hashes):
        key_counts = df.groupBy("key").count()
        half_partition_rows = key_counts.agg(F.sum("count") / (2 * partitions)).scalar()
        top_keys = (
            key_counts.orderBy(desc("count"))
            .limit(2 * partitions)
            .select("*", half_partition_rows)
            .collect()
        )
        if top_keys and top_keys[0][2] >= _MIN_SAMPLE_COUNT:
            break
    return tuple(
        sorted(
            key
            for key, count, threshold in top_keys
            if count >= max(threshold, _MIN_SAMPLE_COUNT)
        )
    )
