"""Read and write a corpus as a single token id stream in indexed files of patched frame-of-reference blocks.

Each task writes one file for its range partition of document ids, with this layout:

    blocks        see ``patched_blocks``; documents may span block boundaries
    block index   an 8-byte start offset per block, plus the end offset of the last block
    documents     the id and token count of each document
    footer        block count, document count and magic bytes

The manifest is written last and lists the corpus files with their start offsets in the token stream.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from salesmart.llm.corpus import select_texts
from salesmart.llm.stages import cache_per_worker, store, task_count
from salesmart.llm.tokens.encoders import TextEncoder, WordEncoder
from salesmart.llm.tokens.patched_blocks import BLOCK_VALUES, pack_blocks, unpack_blocks
from salesmart.llm.tokens.vocabularies import read_tokenizer
from salesmart.llm.words import chunks
from salesmart.sources import files
from salesmart.sources.task_files import make_attempt_file_name, new_file, open_file

_MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, documents long, tokens long"

_CHUNK_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    percentile: float = 90,
    by_word: bool = False,
) -> None:
    """Encode texts with a ``tokenizers`` file and write the token ids, appending ``end_id`` to each document.

    Documents are sorted by ascending id. ``folder`` must not already contain a corpus. ``by_word`` encodes each
    distinct word only once, which is much faster; it requires a tokenizer that drops whitespace and rejects others.

    Null or empty text yields only ``end_id``, and texts are never truncated. Every row is written, including
    duplicates. Null ids sort first, and ties are ordered by text. Empty input produces a corpus with no token files.
    Other columns are ignored.
    """
    folder = files.qualify_path(docs.sparkSession, folder)
    if files.exists(docs.sparkSession, files.join(folder, "manifest")):
        raise FileExistsError(f"{folder} holds a corpus already")
    tokenizer_json = read_tokenizer(tokenizer_path).decode()
    encoder_cls = WordEncoder if by_word else TextEncoder
    # Validate the tokenizer on the driver to fail before any task starts.
    encoder_cls(tokenizer_json)
    get_encoder = cache_per_worker(docs.sparkSession, encoder_cls, tokenizer_json)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_iter = chunks(batches, _CHUNK_BYTES)
        if (first_chunk := next(chunk_iter, None)) is None:
            return
        file_name = f"{make_attempt_file_name()}.tokens"
        with new_file(files.join(folder, file_name)) as file:
            writer = _Writer(file, percentile)
            for chunk in chain([first_chunk], chunk_iter):
                ids, offsets = get_encoder().encode(chunk["text"])
                ids_with_eos = np.insert(ids.view(np.uint32), offsets[1:], end_id)
                writer.append(chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1)
            lengths = writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "documents": [len(lengths)],
                "tokens": [int(lengths.sum())],
            }
        )

    sorted_docs = (
        select_texts(docs, id_col, text_col)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = store(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token-files"
    )
    # An unpartitioned window is safe here because there is only one row per task.
    start = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    file_stats.withColumn("start", start).write.parquet(files.join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a binary column of little-endian uint32 values for a trainer to load.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(files.join(folder, entry["file"])) as file:
                yield from _documents(TokenFile(file), entry["start"], as_bytes)

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        files.join(folder, "manifest")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return manifest.repartition(task_count(spark)).mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("Not a whole token file")
        num_blocks, num_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (num_blocks + 1)
        table_bytes = _DOCUMENT_DTYPE.itemsize * num_documents
        metadata = file.read_at(
            index_bytes + table_bytes, footer_offset - table_bytes - index_bytes
        )
        self._file = file
        self._block_starts = np.frombuffer(metadata[:index_bytes], "<i8")
        self.documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // BLOCK_VALUES
        offsets = self._block_starts[first_block : -(-stop // BLOCK_VALUES) + 1]
        ids = unpack_blocks(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]),
            offsets[:-1] - offsets[0],
        )
        return ids[
            start - first_block * BLOCK_VALUES : stop - first_block * BLOCK_VALUES
        ]


class _Writer:
    def __init__(self, file: pa.NativeFile, percentile: float):
        self._file, self._percentile = file, percentile
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        for start in range(0, len(full_blocks), _TOKENS_PER_BATCH):
            self._write_blocks(full_blocks[start : start + _TOKENS_PER_BATCH])

    def finish(self) -> np.ndarray:
        """Pad and flush the last block, write the file metadata and return each document's token count."""
        self._write_blocks(
            np.resize(self._waiting, BLOCK_VALUES if len(self._waiting) else 0)
        )
        block_starts = lengths_to_offsets(np.concatenate(self._block_sizes))
        documents = np.concatenate(self._documents)
        self._file.write(block_starts.astype("<i8").tobytes() + documents.tobytes())
        self._file.write(
            struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, len(documents), _MAGIC)
        )
        return documents["n_tokens"]

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, offsets = pack_blocks(ids, self._percentile)
        self._file.write(data)
        self._block_sizes.append(np.diff(offsets))


def _documents(
    file: TokenFile, file_start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(file.documents["n_tokens"])
    batch_bounds = run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        documents = file.documents[start:end]
        relative_offsets = offsets[start : end + 1] - offsets[start]
        ids = file.read(offsets[start], offsets[end])
        if as_bytes:
            buffers = [
                None,
                pa.py_buffer((4 * relative_offsets).astype(np.int32)),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            column = pa.Array.from_buffers(pa.binary(), len(documents), buffers)
        else:
            column = to_list_array(ids.astype(np.int64), relative_offsets)
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        doc_starts = file_start + offsets[start:end]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": doc_starts,
                "n_tokens": np.diff(relative_offsets),
                "ids": column,
            }
        )
