"""Tests for shard balance, positions within shards and data movement during rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm.queries import document_shards
from salesmart.llm.sharding import SlotMapStore, assign_shards, rebalance, write_shards
from tests.llm.support import make_edge_case_rows, read_corpus_texts, table
from tests.support import assert_rows, get_generated_tables_path, collect_sorted_rows


def compute_sizes_and_checksums(rows):
    return [
        (doc_id, len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    ]


def assert_contiguous_positions(positions_df):
    by_shard = defaultdict(list)
    for shard, position in positions_df.collect():
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_corpus_is_balanced_by_bytes(spark):
    folder = get_generated_tables_path("sf0.01")
    shards_df = document_shards(spark, folder)
    assert_rows(
        shards_df.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(read_corpus_texts(folder)),
    )
    assert_contiguous_positions(shards_df.select("shard", "slot"))
    sizes = dict(shards_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) <= 1.01 * min(sizes.values())


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    shards_df = assign_shards(
        table(spark, rows), SlotMapStore(spark, str(tmp_path)), 3, slots=8
    )
    assert_rows(
        shards_df.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(rows),
    )
    assert_contiguous_positions(shards_df.select("shard", "position"))


def test_adding_shard_moves_minimal_data_and_preserves_earlier_versions(
    spark, tmp_path
):
    docs_df = table(spark, [(n, "x" * (n % 50)) for n in range(3000)])
    slot_maps = SlotMapStore(spark, str(tmp_path / "maps"))
    initial_df, _, _ = (
        assign_shards(docs_df, slot_maps, num_shards, slots=512)
        for num_shards in (4, 4, 5)
    )
    assert slot_maps.versions() == [1, 2, 3]
    assert slot_maps.moves(1, 2).isEmpty()
    moved_df = (
        slot_maps.moves(2, 3)
        .groupBy("to_shard")
        .agg(F.round(F.sum("slot_bytes") / (3000 * 40.5), 2))
    )
    assert_rows(moved_df, [(4, 0.2)])

    write_shards(docs_df, slot_maps, 1, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df.select("doc_id", "shard")
    ) == collect_sorted_rows(initial_df.select("doc_id", "shard"))
    with pytest.raises(ValueError, match="512 slots"):
        assign_shards(docs_df, slot_maps, 5, slots=1024)


@pytest.mark.parametrize("shards", [7, 10])
def test_rebalance_handles_skew_and_removed_shards(shards):
    rng = random.Random(5)
    sizes = [rng.randrange(100) * (3 if slot % 10 == 0 else 1) for slot in range(2000)]
    before = [slot % 10 for slot in range(2000)]
    after = rebalance(before, sizes, shards, 0.01)
    loads = Counter()
    for shard, size in zip(after, sizes):
        loads[shard] += size
    assert sorted(loads) == list(range(shards))
    assert max(loads.values()) <= 1.02 * sum(sizes) / shards
    assert sum(
        size for size, old, new in zip(sizes, before, after) if old != new
    ) < 0.4 * sum(sizes)
