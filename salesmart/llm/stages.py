"""Helpers for materializing intermediate results of long jobs and running Python code in Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.sources.scratch import materialize

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 4 << 20


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared folder and clean up its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy rows, which adaptive query execution would over-coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes ``factory(data)`` once per Python worker.

    ``data`` is broadcast, so it must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"material": data})

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(broadcast_state.value["material"])
        return broadcast_state.value["built"]

    return get_or_create


def release_worker_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, releasing unused worker memory after each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        release_worker_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for row in transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    list(map(list, zip(*buffer))), schema=arrow_schema
                )
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=arrow_schema)

    return map_batches(df, process_partition, schema)
