"""Parquet tables that are committed together, exactly once per input batch.

Each batch writes its changes to its own folder and then creates a commit marker::

    <folder>/batches/<number>-<attempt>-<batch id>/<table>/...
    <folder>/finished/<number>-<attempt>-<batch id>

Readers only see batches with a commit marker, so a mid-batch failure leaves the previous state
readable, and a replayed batch is detected. Nothing is overwritten or deleted. A store supports one
writer at a time.

Append-only and keyed tables receive only new or changed rows from a batch. Every 8th batch also compacts the
last 8 into one folder, every 64th the last 64, and so on. After n batches a reader therefore opens at most
7 folders per octal digit of n, and a row has been written once per digit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from salesmart.operators.lookups import fits_broadcast, lookup_join
from salesmart.operators.profiling import duplicate_keys
from salesmart.operators.sieves import build_bloom_filter, split_by_bloom_filter
from salesmart.sources import files

_MERGE_EVERY = 8
_VERSION_COLUMN = "_batch_number"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that every batch rewrites in full, such as a summary or a backlog."""

    name: str
    schema: StructType | str


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table to which every batch appends."""

    name: str
    schema: StructType | str


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Each batch writes only the rows that it upserts."""

    name: str
    schema: StructType | str
    key: str


StoredTable = SnapshotTable | AppendOnlyTable | KeyedTable


class BatchStore:
    """The tables that one incremental job maintains in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def apply(self, batch_id: int | str, merge_fn: Callable[[Batch], object]) -> bool:
        """Run ``merge_fn`` and commit its writes atomically. Return False if the batch was already committed."""
        encoded_id = quote(str(batch_id), safe="")
        committed = self._finished()
        if any(marker.split("-", 2)[2] == encoded_id for marker in committed):
            return False
        batch_name = f"{len(committed):09d}-{uuid.uuid4().hex[:8]}-{encoded_id}"
        merge_fn(
            Batch(
                self,
                files.join(self._folder, "batches", batch_name),
                len(committed) + 1,
            )
        )
        if self._finished() != committed:
            raise RuntimeError(
                f"Another writer changed {self._folder} during batch {batch_id}"
            )
        files.create_marker(
            self._spark, files.join(self._folder, "finished", batch_name)
        )
        return True

    def read(self, table: StoredTable, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch. A keyed table can be filtered by ``keys``."""
        df = _scan(self._spark, table, self.current_paths(table))
        current_df = (
            _drop_superseded_rows(df, table)
            if keys is None
            else _get_latest_per_key(_filter_by_keys(df, keys, table.key), table)
        )
        return current_df.select(*files.to_struct_type(table.schema).names)

    def current_paths(self, table: StoredTable, after: int = 0) -> list[str]:
        """Return the folders that currently make up the table, optionally skipping the first ``after`` batches.

        A retention job may delete folders that are no longer part of the table.
        """
        batch_folders = [
            files.join(self._folder, "batches", name) for name in self._finished()
        ]
        if isinstance(table, SnapshotTable):
            return [
                files.join(batch_folder, table.name)
                for batch_folder in batch_folders[-1:]
            ]
        paths, batch_number = [], len(batch_folders)
        while batch_number > after:
            paths.append(
                files.join(
                    batch_folders[batch_number - 1],
                    _get_compacted_name(table, batch_number),
                )
            )
            batch_number -= _count_compacted_batches(batch_number)
        return paths

    def _finished(self) -> list[str]:
        return files.list_names(self._spark, files.join(self._folder, "finished"))


@dataclass(frozen=True)
class Batch:
    """A batch in progress. It must write each of its job's tables once."""

    store: BatchStore
    folder: str
    number: int

    def previous(self, table: StoredTable, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as it was before this batch."""
        return self.store.read(table, keys)

    def contested_keys(self, table: KeyedTable, df: DataFrame) -> DataFrame:
        """Return a superset of the keys in ``df`` that are duplicated or already stored. Only keys are shuffled."""
        incoming_keys = df.select(table.key)
        stored_keys = _scan(
            df.sparkSession, table, self.store.current_paths(table)
        ).select(table.key)
        if fits_broadcast(incoming_keys):
            stored_keys = lookup_join(
                stored_keys, incoming_keys, [table.key], "left_semi", match_nulls=True
            )
        return duplicate_keys(stored_keys.union(incoming_keys), [table.key]).select(
            table.key
        )

    def write(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Write a snapshot, or the new rows of an append-only or keyed table, and read them back."""
        spark = df.sparkSession
        path = files.join(self.folder, table.name)
        schema = files.to_struct_type(table.schema)
        version = (
            {_VERSION_COLUMN: lit(self.number)} if isinstance(table, KeyedTable) else {}
        )
        df.to(schema).withColumns(version).write.parquet(path)
        self._merge_if_due(spark, table, path)
        return spark.read.schema(schema).parquet(path)

    def write_split(
        self,
        df: DataFrame,
        condition: Column,
        append_table: AppendOnlyTable,
        snapshot_table: SnapshotTable,
    ) -> None:
        """Append rows matching ``condition`` to ``append_table`` and snapshot the rest, writing each row once.

        The columns of ``snapshot_table`` must be a subset of those of ``append_table``.
        """
        spark = df.sparkSession
        staging_folder = files.join(self.folder, f"{append_table.name}-split")
        routed_df = df.withColumn(
            "_table", when(condition, append_table.name).otherwise(snapshot_table.name)
        )
        schema = StructType(list(files.to_struct_type(append_table.schema))).add(
            "_table", "string"
        )
        routed_df.to(schema).write.partitionBy("_table").parquet(staging_folder)
        for table in append_table, snapshot_table:
            partition_path = files.join(staging_folder, f"_table={table.name}")
            path = files.join(self.folder, table.name)
            if files.exists(spark, partition_path):
                files.rename(spark, partition_path, path)
                self._merge_if_due(spark, table, path)
            else:
                self.write(table, _scan(spark, table, []))

    def _merge_if_due(self, spark: SparkSession, table: StoredTable, path: str) -> None:
        if (
            not isinstance(table, SnapshotTable)
            and (num_batches := _count_compacted_batches(self.number)) > 1
        ):
            recent_df = _scan(
                spark,
                table,
                [path, *self.store.current_paths(table, self.number - num_batches)],
            )
            _drop_superseded_rows(recent_df, table).write.parquet(
                files.join(self.folder, _get_compacted_name(table, self.number))
            )


def _count_compacted_batches(batch_number: int) -> int:
    return (
        _MERGE_EVERY * _count_compacted_batches(batch_number // _MERGE_EVERY)
        if batch_number % _MERGE_EVERY == 0
        else 1
    )


def _get_compacted_name(table: StoredTable, batch_number: int) -> str:
    return (
        f"{table.name}-merged"
        if _count_compacted_batches(batch_number) > 1
        else table.name
    )


def _scan(spark: SparkSession, table: StoredTable, paths: list[str]) -> DataFrame:
    schema = StructType(list(files.to_struct_type(table.schema)))
    if isinstance(table, KeyedTable):
        schema.add(_VERSION_COLUMN, "integer")
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else files.create_empty_df(spark, schema)
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    distinct_keys = keys.select(
        col(key).try_cast(df.schema[key].dataType).alias(key)
    ).distinct()
    if not fits_broadcast(distinct_keys):
        df, _ = split_by_bloom_filter(df, build_bloom_filter(distinct_keys, key), key)
    return lookup_join(df, distinct_keys, [key], "left_semi")


def _drop_superseded_rows(df: DataFrame, table: StoredTable) -> DataFrame:
    """Drop rows superseded by a later batch. Rows whose key was written only once bypass the shuffle."""
    if not isinstance(table, KeyedTable):
        return df
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        df, build_bloom_filter(duplicate_keys(df, [table.key]), table.key), table.key
    )
    return unique_df.unionByName(_get_latest_per_key(possible_duplicates_df, table))


def _get_latest_per_key(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the row with the highest batch number for each key."""
    return (
        df.groupBy(table.key)
        .agg(max_by(struct(*df.columns), _VERSION_COLUMN).alias("row"))
        .select("row.*")
    )
