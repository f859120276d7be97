"""Opening a source table's Parquet files so that none of them can break its schema unnoticed.

Spark takes a table's schema from one file, and reads a column that another file lacks as nulls.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from salesmart.session import register_module_by_value
from salesmart.sources import files, task_files
from salesmart.sources.schemas import SCHEMAS, check_schema

# For each type that has room for one, an absurd value that is read in place of a column that a file lacks.
_MISSING_COLUMN_SENTINELS = {
    "integer": "-2147483549",
    "long": "-9223372036854775643",
    "decimal": "-999999999937.9973",
    "string": "'\\u0000absent column\\u0000'",
    "date": "DATE '9987-06-13'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58.999983'",
}


def scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The file or folder at ``path``, once the footer of every file has been checked against ``table``.

    On a file system that only Spark can open, the files are checked while they are read instead.
    """
    if not task_files.can_open(files.qualify_path(spark, path)) and not files.is_file(
        spark, path
    ):
        return read_with_column_checks(spark.read, path, table)
    return spark.read.schema(
        _get_validated_schema(spark, path, table, files.get_fingerprint(spark, path))
    ).parquet(path)


def read_with_column_checks(
    reader: DataFrameReader | DataStreamReader, folder: str, table: str
) -> DataFrame:
    """The files in ``folder`` in the declared types. One that lacks a column fails the job or batch that reads it."""
    absent = {
        field.name: _MISSING_COLUMN_SENTINELS[kind]
        for field in SCHEMAS[table]
        if (kind := field.dataType.typeName()) in _MISSING_COLUMN_SENTINELS
    }
    schema = StructType()
    for field in SCHEMAS[table]:
        default = (
            {"EXISTS_DEFAULT": absent[field.name]} if field.name in absent else None
        )
        schema.add(field.name, field.dataType, metadata=default)
    refusals = (
        _raise_on_missing_column(table, column, value)
        for column, value in absent.items()
    )
    checked = reader.schema(schema).parquet(folder).where(isnull(coalesce(*refusals)))
    return checked.select(
        *(col(name).alias(name, metadata={}) for name in schema.names)
    )


def _raise_on_missing_column(table: str, column: str, absent: str) -> Column:
    complaint = concat(
        lit(f"Table {table}: column {column} is missing in "),
        col("_metadata.file_path"),
    )
    return when(col(column) == expr(absent), raise_error(complaint))


@lru_cache(maxsize=64)
def _get_validated_schema(
    spark: SparkSession, path: str, table: str, _fingerprint: tuple
) -> StructType:
    """The files' own schema. Reading footers takes Spark jobs, so it is repeated only when the files change."""
    rows = spark.read.parquet(path)
    if not files.is_file(spark, path):
        for footer, example in _read_distinct_footer_schemas(spark, path, table):
            stored = StructType.fromDDL(footer) if footer else StructType()
            in_folder_names = [
                field for field in rows.schema if f"/{field.name}=" in example
            ]
            check_schema(_to_timestamp_ntz([*stored, *in_folder_names]), table, example)
    return _to_timestamp_ntz(rows.schema)


def _read_distinct_footer_schemas(
    spark: SparkSession, folder: str, table: str
) -> list[tuple[str, str]]:
    """Each combination of declared columns and types that occurs, with one file that has it. Executors read them."""
    declared = set(SCHEMAS[table].names)

    def describe(path: str) -> str:
        with task_files.open_file(path) as file:
            fields = [
                field
                for field in pq.read_schema(file)
                if field.name.lower() in declared
            ]
        return ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            for field in from_arrow_schema(fields)
        )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "footer",
                pa.array(map(describe, batch["path"].to_pylist()), pa.string()),
            )

    register_module_by_value(task_files.__name__)
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path")
    )
    return sorted(
        paths.mapInArrow(read, "path string, footer string")
        .groupBy("footer")
        .agg(F.min("path"))
        .collect()
    )


def _to_timestamp_ntz(fields: Iterable[StructField]) -> StructType:
    """Have timestamps read as they are stored rather than in the session's zone."""
    schema = StructType()
    for field in fields:
        schema.add(
            field.name,
            TimestampNTZType() if field.dataType == TimestampType() else field.dataType,
        )
    return schema
