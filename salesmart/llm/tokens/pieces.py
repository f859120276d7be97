"""SentencePiece encoding with source byte offsets, and decoding. Neither requires a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from salesmart.llm.arrays import to_list_array, lengths_to_offsets
from salesmart.llm.corpus import select_texts
from salesmart.llm.stages import map_batches, cache_per_worker
from salesmart.llm.tokens.piece_model import PieceModel
from salesmart.llm.tokens.vocabularies import read_tokenizer
from salesmart.llm.words import chunks

_CHUNK_BYTES = 1 << 18


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, ``ids``, and the pieces' UTF-8 byte offsets ``starts`` and ``ends``.

    Offsets are tracked through normalization, so they refer to the original text. When one source character maps to
    several pieces, the last piece spans it and the others have empty spans. BOS and EOS tokens also have empty spans.
    ``round_trip`` decodes the ids in the same pass and adds the result as ``decoded``.

    Null text is treated as empty and yields only the requested BOS and EOS ids. Texts are never truncated. Returns one
    row per input row, including duplicates and null ids. Empty input returns no rows. Other columns are ignored.
    """
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, read_tokenizer(model_path)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            *columns, offsets = get_model().encode(chunk["text"])
            if add_bos:
                columns, offsets = _insert_marker(
                    columns, offsets, offsets[:-1], get_model().library.bos_id(), 0
                )
            if add_eos:
                byte_lengths = pc.binary_length(chunk["text"]).to_numpy()
                columns, offsets = _insert_marker(
                    columns,
                    offsets,
                    offsets[1:],
                    get_model().library.eos_id(),
                    byte_lengths,
                )
            list_columns = {
                name: to_list_array(values, offsets)
                for name, values in zip(("ids", "starts", "ends"), columns)
            }
            decoded = (
                {
                    "decoded": pa.array(
                        get_model().decode(columns[0], offsets), pa.string()
                    )
                }
                if round_trip
                else {}
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **list_columns, **decoded}
            )

    schema = (
        "doc_id long, ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * round_trip
    )
    return select_texts(docs, id_col, text_col).mapInArrow(encode_batches, schema)


def decode_pieces(
    encoded: DataFrame, model_path: str, *, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each array of token ids, returning ``doc_id`` and the ``decoded`` text.

    A null array decodes to an empty string, and null token ids are skipped. Out-of-vocabulary ids decode as unknown.
    """
    get_model = cache_per_worker(
        encoded.sparkSession, PieceModel, read_tokenizer(model_path)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = get_model().library
        for batch in filter(len, batches):
            ids = batch["ids"].flatten().to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id()
            ).astype(np.int32)
            texts = get_model().decode(
                ids, lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": pa.array(texts, pa.string())}
            )

    ids = array_compact(coalesce(col(ids_col).cast("array<long>"), array()))
    ids_df = encoded.select(col(id_col).cast("long").alias("doc_id"), ids.alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id long, decoded string")


def _insert_marker(
    columns: list[np.ndarray],
    offsets: np.ndarray,
    positions: np.ndarray,
    token_id: int,
    byte_offset: int | np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Insert a special token with an empty span into each text's ids, starts and ends."""
    new_columns = [
        np.insert(column, positions, value)
        for column, value in zip(columns, (token_id, byte_offset, byte_offset))
    ]
    return new_columns, offsets + np.arange(len(offsets))
