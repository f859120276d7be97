"""Hash-based sharding with a fixed number of virtual slots.

A record's id always hashes to the same one of several thousand slots. A small, versioned map assigns each slot to a
shard. Rebalancing updates the map, so only records in reassigned slots move.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from salesmart.llm.corpus import select_texts
from salesmart.llm.stages import store
from salesmart.sources import files

# Bounds the slot map, which has one row per slot and is both collected and broadcast.
MAX_SLOTS = 1 << 18

_SLOT_ENTRY_SCHEMA = "shard int, slot_bytes long, slot_rows long"


@dataclass(frozen=True)
class SlotMapStore:
    """Append-only store of immutable slot map versions, numbered from 1."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [
            version
            for version in self._begun()
            if files.exists(self.spark, self._path(version, "_COMPLETE"))
        ]

    def read(self, version: int) -> DataFrame:
        """Read a version's ``virtual_slot`` to ``shard`` map, with ``slot_bytes`` and ``slot_rows`` at write time."""
        return self.spark.read.schema(
            f"virtual_slot int, {_SLOT_ENTRY_SCHEMA}"
        ).parquet(self._path(version))

    def latest_owners(self) -> list[int] | None:
        """Return each slot's shard in the latest version, or None if there are no versions."""
        versions = self.versions()
        return (
            [row.shard for row in sorted(self.read(versions[-1]).collect())]
            if versions
            else None
        )

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots reassigned between two versions, with ``from_shard``, ``to_shard`` and their sizes."""
        old_map = self.read(old_version).select(
            "virtual_slot", col("shard").alias("from_shard")
        )
        new_map = self.read(new_version).withColumnRenamed("shard", "to_shard")
        return old_map.join(new_map, "virtual_slot").where(
            col("from_shard") != col("to_shard")
        )

    def add(
        self, owners: Sequence[int], slot_bytes: Sequence[int], slot_rows: Sequence[int]
    ) -> int:
        """Write a new version and return its number."""
        version = max(self._begun(), default=0) + 1
        columns = {
            "shard": (owners, "int"),
            "slot_bytes": (slot_bytes, "long"),
            "slot_rows": (slot_rows, "long"),
        }
        array_cols = (
            from_json(lit(json.dumps(values)), f"array<{element_type}>").alias(name)
            for name, (values, element_type) in columns.items()
        )
        entries = (
            self.spark.range(1, numPartitions=1)
            .select(*array_cols)
            .select(posexplode(arrays_zip(*columns)))
        )
        entries.select(col("pos").alias("virtual_slot"), "col.*").write.parquet(
            self._path(version)
        )
        files.create_marker(self.spark, self._path(version, "_COMPLETE"))
        return version

    def _begun(self) -> list[int]:
        names = files.list_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def _path(self, version: int, *parts: str) -> str:
        return files.join(self.folder, f"version={version}", *parts)


def virtual_slot(id_col: str, slots: int) -> Column:
    """Hash an id to its virtual slot. With a stored map, this locates a record's shard without scanning any data."""
    return pmod(xxhash64(col(id_col).cast("long")), lit(slots)).cast("int")


def assign_shards(
    docs: DataFrame,
    map_store: SlotMapStore,
    shards: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = 16384,
    record_overhead: int = 16,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size and save the slot map as a new version.

    If ``map_store`` already has a version, ``rebalance`` starts from it to minimize data movement. Returns ``doc_id``,
    ``size`` (UTF-8 bytes plus ``record_overhead``), ``text_crc32``, ``shard``, ``position`` (consecutive from 0 within
    the shard), ``virtual_slot`` and ``map_version`` for each row.

    Null text is treated as empty. Rows with the same id, including null, share a slot but get distinct positions.
    Slots are never split, so one very long text can skew its shard. Empty input returns no rows, with slots assigned
    round-robin. Other columns are ignored.
    """
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"Expected 1 <= shards <= slots <= {MAX_SLOTS}, not {shards} shards and {slots} slots"
        )
    owners = map_store.latest_owners() or [None] * slots
    if len(owners) != slots:
        raise ValueError(
            f"The stored map has {len(owners)} slots, and that number cannot change"
        )

    record_stats = select_texts(docs, id_col, text_col).select(
        "doc_id",
        (octet_length("text").cast("long") + record_overhead).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        virtual_slot("doc_id", slots).alias("virtual_slot"),
    )
    records = store(record_stats, "record-sizes")
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    for slot, size, row_count in (
        records.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = size, row_count
    version = map_store.add(
        rebalance(owners, slot_bytes, shards, tolerance), slot_bytes, slot_rows
    )

    # Number rows per slot and add the slot's offset, so that no task has to number an entire shard.
    rows_before = F.sum("slot_rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    ) - col("slot_rows")
    slot_offsets = map_store.read(version).select(
        "virtual_slot", "shard", rows_before.alias("rows_before")
    )
    position_in_slot = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
        )
        - 1
    )
    return records.join(broadcast(slot_offsets), "virtual_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("rows_before") + position_in_slot).alias("position"),
        "virtual_slot",
        lit(version).alias("map_version"),
    )


def write_shards(
    docs: DataFrame,
    map_store: SlotMapStore,
    version: int,
    path: str,
    *,
    id_col: str = "doc_id",
) -> None:
    """Write full rows to a new Parquet table, partitioned by shard and sorted by slot.

    Existing ``shard`` or ``virtual_slot`` columns are replaced.
    """
    slot_map = map_store.read(version).select("virtual_slot", "shard")
    docs_with_slots = docs.withColumn(
        "virtual_slot", virtual_slot(id_col, slot_map.count())
    ).drop("shard")
    sharded_docs = docs_with_slots.join(broadcast(slot_map), "virtual_slot")
    sort_cols = ["shard", "virtual_slot", id_col]
    sharded_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(path, partitionBy="shard")


def rebalance(
    owners: Sequence[int | None],
    slot_bytes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return each slot's shard after balancing shard sizes, moving only as many slots as needed.

    Shards more than ``tolerance`` above the mean size release the slots that fit within their excess. These slots, and
    any without a valid shard, are assigned to the least-loaded shard, largest first. Unassigned empty slots are
    distributed round-robin to spread future data evenly.
    """
    owners = [
        owner if owner is not None and owner < shards else None for owner in owners
    ]
    loads = [0] * shards
    for owner, size in zip(owners, slot_bytes):
        if owner is not None:
            loads[owner] += size

    mean_load = sum(slot_bytes) / shards
    overloaded = {
        shard for shard, load in enumerate(loads) if load > mean_load * (1 + tolerance)
    }
    slots_by_size = sorted(
        (slot for slot, size in enumerate(slot_bytes) if size),
        key=lambda slot: -slot_bytes[slot],
    )
    for slot in slots_by_size:
        if (
            owners[slot] in overloaded
            and loads[owners[slot]] - slot_bytes[slot] >= mean_load
        ):
            loads[owners[slot]] -= slot_bytes[slot]
            owners[slot] = None

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_by_size:
        if owners[slot] is None:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
    return [
        slot % shards if owner is None else owner for slot, owner in enumerate(owners)
    ]
