"""Validate order lines and quarantine invalid ones with their failure reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from salesmart.operators.lookups import lookup_join
from salesmart.operators.profiling import duplicate_keys
from salesmart.plans.marts import grains
from salesmart.plans.quality.checks import has_invalid_quantity, has_invalid_revenue
from salesmart.sources.files import replace_table
from salesmart.sources.scratch import create_scratch_folder
from salesmart.sources.tables import SalesTables, Source, load_tables


def flag_invalid_lines(tables: SalesTables) -> DataFrame:
    """Add ``reasons`` to each raw line: a comma-separated list of failed checks, empty if the line is valid."""
    lines = tables.order_detail
    headers = tables.order_header.select(
        "order_id", isnull("customer_id").alias("lacks_customer")
    )
    with_counts = lookup_join(
        lines, duplicate_keys(lines, ["line_id"]), ["line_id"], match_nulls=True
    )
    enriched = grains.with_product(
        lookup_join(with_counts, headers, ["order_id"], key_source=lines),
        tables,
        "product_category",
    )
    failure_conditions = {
        "no_header": isnull("lacks_customer"),
        "null_customer": col("lacks_customer"),
        "null_product": isnull("product_id"),
        "null_line_total": isnull("line_total"),
        "null_order_qty": isnull("order_qty"),
        "duplicate_line_id": isnotnull("duplicate_count"),
        "invalid_qty": has_invalid_quantity(),
        "invalid_revenue": has_invalid_revenue(),
        "missing_category": isnull("product_category"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return enriched.select(*lines.columns, reasons.alias("reasons"))


def defective_line_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate the raw order lines and return the quarantined ones with their failure reasons.

    A single pass overwrites both partitions: ``checked_lines/verdict=accepted`` and ``.../verdict=quarantined``.
    """
    verdict = when(col("reasons") == "", "accepted").otherwise("quarantined")
    checked_lines = flag_invalid_lines(load_tables(spark, source)).withColumn(
        "verdict", verdict
    )
    saved_lines = replace_table(
        checked_lines,
        target or create_scratch_folder(spark, "quarantine"),
        "checked_lines",
        ["verdict"],
    )
    return saved_lines.where(col("verdict") == "quarantined").drop("verdict")
