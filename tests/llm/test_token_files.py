"""Round-trip tests for patched block encoding, and checks of token files against the reference tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm.queries import WORD_TOKENIZER, stored_token_ids
from salesmart.llm.tokens import read_token_files, write_token_files
from salesmart.llm.tokens.patched_blocks import BLOCK_VALUES, pack_blocks, unpack_blocks
from salesmart.llm.tokens.token_files import TokenFile
from salesmart.llm.tokens.vocabularies import WordCache
from tests.llm.support import (
    make_edge_case_rows,
    read_corpus_texts,
    table,
    get_tokenizer_path,
)
from tests.support import assert_rows


def reference_tokenize(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(9)
    blocks = [rng.integers(0, 2**bits, BLOCK_VALUES) for bits in range(33)]
    blocks += [block >> rng.integers(0, 32, BLOCK_VALUES) for block in blocks]
    blocks += [2**32 - 1 - block for block in blocks]
    data, offsets = pack_blocks(np.concatenate(blocks), percentile)
    assert np.array_equal(unpack_blocks(data, offsets[:-1]), np.concatenate(blocks))
    assert np.array_equal(unpack_blocks(data, offsets[[40]]), blocks[40])


def test_outliers_and_high_minimum_do_not_increase_bit_width():
    values = 1_000_000 + np.arange(BLOCK_VALUES) % 8
    values[[3, 200]] += 500_000
    header_bytes = 7
    bit_plane_bytes = 3 * 32
    exception_bytes = 2 * (1 + 2)
    assert (
        len(pack_blocks(values, 90)[0])
        == header_bytes + bit_plane_bytes + exception_bytes
    )


def test_stored_token_ids_match_reference_tokenizer(spark, generated):
    expected = reference_tokenize(read_corpus_texts(generated), WORD_TOKENIZER)
    checksums = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected]
    assert_rows(stored_token_ids(spark, generated), checksums)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, configure, name, by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        (4, "Another text"),
        (-(2**62), "far away " * 200_000),
    ]
    write_token_files(
        table(spark, rows), str(tmp_path), get_tokenizer_path(name), 2, by_word=by_word
    )
    assert len(list(tmp_path.glob("*.tokens"))) > 3
    (tmp_path / "00000000-lost-attempt.tokens").write_bytes(
        b"made-up remains of a lost task"
    )
    assert_rows(read_token_files(spark, str(tmp_path)), reference_tokenize(rows, name))


def test_reads_token_ranges_and_rejects_truncated_file(spark, tmp_path):
    write_token_files(
        table(spark, make_edge_case_rows()),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    tokens = [
        token
        for *_, ids in reference_tokenize(make_edge_case_rows(), WORD_TOKENIZER)
        for token in ids
    ]
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.tokens"))
    for start, stop in (
        (0, 1),
        (255, 257),
        (512, 512),
        (1000, 9000),
        (len(tokens) - 3, len(tokens)),
    ):
        assert (
            TokenFile(pa.BufferReader(content)).read(start, stop).tolist()
            == tokens[start:stop]
        )
    with pytest.raises(ValueError, match="whole token file"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_fails_before_writing_if_corpus_exists(spark, tmp_path):
    write_token_files(
        table(spark, [(1, "first")]),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, [(2, "second")]),
            str(tmp_path),
            get_tokenizer_path(WORD_TOKENIZER),
            2,
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            table(spark, []),
            str(tmp_path),
            get_tokenizer_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )


def test_full_cache_keeps_earliest_entries_and_encodes_misses():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or [[len(word)] * len(word) for word in words],
        max_bytes=200,
    )
    for _ in range(2):
        ids, offsets = cache.encode(pa.array(["a", "bb", "a"]), np.array([0, 2, 2, 3]))
        assert (ids.tolist(), offsets.tolist()) == ([1, 2, 2, 1], [0, 3, 3, 4])
    assert cache_misses == ["a", "bb", "bb"]
