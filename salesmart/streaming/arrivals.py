"""Stream incoming files and merge each micro-batch into stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources import files, parquet_files
from salesmart.sources.batch_store import Batch, BatchStore


def arriving_rows(
    spark: SparkSession,
    folder: str,
    table: str = "order_detail",
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``. A backlog is split into size-limited micro-batches.

    A file that violates the table's schema fails the query before its batch is committed.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return parquet_files.read_with_column_checks(reader, folder, table)


def merge_batches(
    stream_df: DataFrame, target: str, merge_fn: Callable[[Batch, DataFrame], object]
) -> StreamingQuery:
    """Start a query that calls ``merge_fn`` for each micro-batch not yet committed to the store in ``target``.

    The query stops after processing all available data. Its checkpoint is stored alongside the data in ``target``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        BatchStore(batch_df.sparkSession, target).apply(
            batch_id, lambda batch: merge_fn(batch, batch_df)
        )

    writer = stream_df.writeStream.option(
        "checkpointLocation", files.join(target, "checkpoint")
    )
    return writer.trigger(availableNow=True).foreachBatch(process_batch).start()
