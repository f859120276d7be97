"""Load the source tables of the sales model from Parquet files, a database or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession

from salesmart.sources import files, parquet_files
from salesmart.sources.database import Database, read_query, read_table
from salesmart.sources.schemas import SCHEMAS, conform_to_schema
from salesmart.sources.scratch import materialize

# Partition columns for parallel JDBC reads of the large tables.
_JDBC_PARTITION_COLUMNS = {
    "order_header": "order_id",
    "order_detail": "line_id",
    "product": "product_id",
}


class SalesTables:
    """The source tables as attributes. Each is loaded and validated against its schema on first access.

    The first column of every table except ``order_detail`` and ``categorizer_reply`` must be a unique key.
    """

    order_header: DataFrame
    order_detail: DataFrame
    product: DataFrame
    product_subcategory: DataFrame
    product_category: DataFrame
    territory: DataFrame
    categorizer_reply: DataFrame
    loyalty_enrolment: DataFrame

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._table = cache(lambda name: conform_to_schema(load_table(name), name))

    @classmethod
    def of(cls, **dfs: DataFrame) -> SalesTables:
        """Create tables from DataFrames. Only the tables that a job reads are required."""
        return cls(dfs.__getitem__)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> SalesTables:
        """Load tables from a Spark catalog database, such as those written by ``write_bucketed_tables``."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replace(self, **overrides: DataFrame) -> SalesTables:
        """Return a copy with the given tables replaced, such as ``order_detail`` for a single batch."""
        return SalesTables(
            lambda name: overrides[name] if name in overrides else self._table(name)
        )

    def where(self, table: str, condition: Column) -> SalesTables:
        """Return a copy with ``table`` filtered by ``condition``. Tables are still loaded lazily."""
        return SalesTables(
            lambda name: (
                self._table(name).where(condition)
                if name == table
                else self._table(name)
            )
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self._table(name)


Source = str | PathLike | Database | SalesTables


def load_tables(spark: SparkSession, source: Source) -> SalesTables:
    """Load tables from a database, or from a folder containing ``<table>.parquet`` files or folders."""
    if isinstance(source, SalesTables):
        return source
    return SalesTables(
        partial(_extract if isinstance(source, Database) else _scan, spark, source)
    )


def _scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return parquet_files.scan(spark, files.join(folder, f"{table}.parquet"), table)


def _extract(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Extract and materialize a table once, so all steps of a job see the same rows without querying it again."""
    partition_column = _JDBC_PARTITION_COLUMNS.get(table)
    if table in database.queries:
        df = read_query(spark, database, database.queries[table], partition_column)
    else:
        df = read_table(spark, database, table, partition_column)
    return materialize(conform_to_schema(df, table), table)
