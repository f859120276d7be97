"""A bucketed layout that co-locates order lines with their headers, for when many reports share one load."""

from salesmart.sources.schemas import SALES_SCHEMAS
from salesmart.sources.tables import SalesTables


def write_bucketed_tables(tables: SalesTables, database: str, buckets: int) -> None:
    """Copy the tables into a catalog database, with headers and lines bucketed identically by ``order_id``.

    Reports on ``SalesTables.in_catalog`` can then aggregate orders and join them to their headers without a shuffle.
    One task reads a whole bucket, so choose enough ``buckets`` to keep each to a few hundred megabytes,
    and use unbucketed files if individual orders are larger than that.
    """
    for name in SALES_SCHEMAS:
        df = getattr(tables, name)
        writer = df.write
        if "order_id" in df.columns:
            writer = df.repartition(buckets, "order_id").write.bucketBy(
                buckets, "order_id"
            )
        writer.mode("overwrite").saveAsTable(f"{database}.{name}")
