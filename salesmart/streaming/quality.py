"""Streaming data quality checks per load date, so that bad data is detected as soon as it is ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.merging import add_totals, append_keys_to_ledger
from salesmart.plans.marts import grains
from salesmart.plans.quality.checks import (
    REQUIRED_LINE_COLUMNS,
    has_invalid_quantity,
    has_invalid_revenue,
)
from salesmart.sources.batch_store import (
    Batch,
    BatchStore,
    AppendOnlyTable,
    SnapshotTable,
)
from salesmart.sources.tables import SalesTables
from salesmart.streaming.arrivals import merge_batches

LINE_IDS = AppendOnlyTable("line_ids", "load_date date, line_id bigint")
CHECKS = SnapshotTable(
    "checks",
    """load_date date, total_rows bigint, null_product_id bigint, null_line_total bigint, null_order_qty bigint,
    invalid_qty_rows bigint, invalid_revenue_rows bigint, missing_category_rows bigint, repeated_id_rows bigint""",
)


def refresh_cleaning_checks(
    lines: DataFrame, tables: SalesTables, target: str
) -> StreamingQuery:
    """Incrementally update the data quality counts per load date, derived from each line's ``modified_date``."""

    def merge_batch(batch: Batch, batch_df: DataFrame) -> None:
        dated_lines = batch_df.withColumn("load_date", to_date("modified_date"))
        line_ids = append_keys_to_ledger(
            batch,
            LINE_IDS,
            dated_lines.select("load_date", "line_id").distinct(),
            "load_date",
            ["line_id"],
        )
        deltas = (
            grains.with_product(dated_lines, tables, "product_category")
            .groupBy("load_date")
            .agg(
                count("*").alias("total_rows"),
                *(
                    count_if(isnull(column)).alias(f"null_{column}")
                    for column in REQUIRED_LINE_COLUMNS
                ),
                count_if(has_invalid_quantity()).alias("invalid_qty_rows"),
                count_if(has_invalid_revenue()).alias("invalid_revenue_rows"),
                count_if(isnull("product_category")).alias("missing_category_rows"),
            )
            .join(
                line_ids.groupBy("load_date").agg(F.sum("is_new").alias("new_ids")),
                "load_date",
            )
            .withColumn("repeated_id_rows", col("total_rows") - col("new_ids"))
        )
        batch.write(CHECKS, add_totals(batch.previous(CHECKS), deltas, ["load_date"]))

    return merge_batches(lines, target, merge_batch)


def read_cleaning_checks(spark: SparkSession, target: str) -> DataFrame:
    """Return data quality counts per ``load_date``. ``repeated_id_rows`` is total rows minus distinct line ids."""
    return BatchStore(spark, target).read(CHECKS)
