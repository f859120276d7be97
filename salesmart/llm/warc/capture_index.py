"""A sorted two-level index: compressed blocks of lines, and a sparse block index with one entry per block.

The index is range-partitioned by key into parts. Each has a ``.cdx.gz`` file of blocks and an ``.idx`` file with their
first and last keys and byte ranges. A lookup binary-searches the manifest, then the part's block index, and reads only
the blocks that may contain its prefix. No process holds more than the manifest and a few block indexes in memory.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.stages import map_rows, shuffle_cleanup, task_count
from salesmart.sources import files
from salesmart.sources.task_files import (
    make_attempt_file_name,
    new_file,
    open_file,
    read_range,
)

_MANIFEST_SCHEMA = "first_key string, last_key string, part string"
_PROBE_SCHEMA = "prefix string, part string, offset long, length long"


def write_index(entries: DataFrame, folder: str, block_lines: int) -> None:
    """Index rows of ``key`` and ``entry``, which must not contain tabs or newlines. The manifest is written last."""
    sorted_entries = entries.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    manifest = map_rows(
        sorted_entries,
        partial(_write_part, folder=folder, block_lines=block_lines),
        _MANIFEST_SCHEMA,
    )
    with shuffle_cleanup(entries.sparkSession):
        manifest.write.parquet(_manifest_path(folder))


def has_index(spark: SparkSession, folder: str) -> bool:
    """Return whether the index manifest exists in ``folder``."""
    return files.exists(spark, _manifest_path(folder))


def search_index(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return ``prefix``, ``key`` and ``entry`` for every key that starts with one of the distinct ``prefix`` values.

    ``com,example)`` matches a host's captures, ``com,example,`` matches its subdomains, and the empty prefix matches
    everything. Blocks for a prefix with many matches are distributed across tasks, and each block is read once.
    """
    spark = prefixes.sparkSession
    folder = files.qualify_path(spark, folder)
    # The manifest has only one row per task that wrote the index.
    parts = sorted(
        map(
            tuple,
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(_manifest_path(folder))
            .collect(),
        )
    )
    sorted_prefixes = (
        prefixes.select("prefix")
        .dropna()
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    probes = map_rows(
        sorted_prefixes,
        partial(_find_blocks, folder=folder, parts=parts),
        _PROBE_SCHEMA,
    )
    by_block = probes.repartition(
        task_count(spark), "part", "offset"
    ).sortWithinPartitions("part", "offset")
    return map_rows(
        by_block,
        partial(_search_blocks, folder=folder),
        "prefix string, key string, entry string",
    )


def _manifest_path(folder: str) -> str:
    return files.join(folder, "index", "parts")


def _write_part(
    rows: Iterator[tuple], folder: str, block_lines: int
) -> Iterator[tuple]:
    block = list(islice(rows, block_lines))
    if not block:
        return
    part = make_attempt_file_name()
    block_index = []
    offset = 0
    with new_file(files.join(folder, "index", f"{part}.cdx.gz")) as file:
        while block:
            gzip_member = gzip.compress(
                "".join(f"{key}\t{entry}\n" for key, entry in block).encode(),
                6,
                mtime=0,
            )
            block_index.append((block[0][0], block[-1][0], offset, len(gzip_member)))
            offset += file.write(gzip_member)
            block = list(islice(rows, block_lines))
    with new_file(files.join(folder, "index", f"{part}.idx")) as file:
        file.write("".join(json.dumps(entry) + "\n" for entry in block_index).encode())
    yield block_index[0][0], block_index[-1][1], part


def _find_blocks(
    rows: Iterable[tuple], folder: str, parts: Sequence[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=4)
    def load_block_index(part: str) -> list[list]:
        with open_file(files.join(folder, "index", f"{part}.idx")) as file:
            return [json.loads(line) for line in file.read().splitlines()]

    for (prefix,) in rows:
        for _, _, part in _find_overlapping_ranges(parts, prefix):
            for _, _, offset, length in _find_overlapping_ranges(
                load_block_index(part), prefix
            ):
                yield prefix, part, offset, length


def _search_blocks(probes: Iterable[tuple], folder: str) -> Iterator[tuple]:
    for (part, offset, length), group in groupby(probes, itemgetter(1, 2, 3)):
        block = gzip.decompress(
            read_range(files.join(folder, "index", f"{part}.cdx.gz"), offset, length)
        )
        lines = [line.split("\t") for line in block.decode().split("\n")[:-1]]
        for prefix, *_ in group:
            for key, entry in _find_overlapping_ranges(lines, prefix, last_key=0):
                yield prefix, key, entry


def _find_overlapping_ranges(
    key_ranges: Sequence[Sequence], prefix: str, last_key: int = 1
) -> Sequence[Sequence]:
    """Return the ranges that may contain a key with ``prefix``. Ranges must be sorted, with their first key at index 0."""
    start = bisect_left(key_ranges, prefix, key=itemgetter(last_key))
    return key_ranges[
        start : bisect_right(
            key_ranges, prefix, start, key=lambda keys: keys[0][: len(prefix)]
        )
    ]
