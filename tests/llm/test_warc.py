"""Tests for WARC round trips and sequential reads, and for index lookups against a full key scan."""

import gzip
import io
import random
from datetime import UTC, datetime

import pytest

from salesmart.llm.queries import archived_pages
from salesmart.llm.warc import (
    find_captures,
    read_captures,
    search_index,
    url_key,
    write_archives,
)
from salesmart.llm.warc.capture_index import write_index
from salesmart.sql_definitions import get_sql_definition
from tests.llm.support import table
from tests.support import NO_BROADCAST_CONFIG, assert_matches_sql, assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
COPIED, SHORT = "é" * 50, "x" * 99


def read_warc_headers(path):
    """Yield each record's header fields, reading sequentially like a standard WARC reader."""
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while stream.readline() == b"WARC/1.1\r\n":
        headers = dict(
            line.decode().rstrip("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        assert stream.read(int(headers["Content-Length"])).startswith(b"HTTP/1.1 200")
        assert stream.read(4) == b"\r\n\r\n"
        yield headers
    assert not stream.read()


def test_archived_pages_match_sql(spark, generated):
    assert_matches_sql(
        archived_pages(spark, generated),
        generated,
        get_sql_definition("archived_pages"),
        ["pages"],
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages_with_original_ids = [
        ((-5, "http://a.example/", COPIED), None),
        ((-5, "http://a.example/", COPIED), None),
        ((1, "https://WWW.a.example#top", COPIED), -5),
        ((None, "http://b.example/", COPIED), -5),
        ((2, None, COPIED), -5),
        ((3, None, SHORT), None),
        ((4, "", SHORT), None),
        ((5, "http://a.example/x y\r\nWARC-Type: forged\t ", None), None),
        ((6, "not a url 😀", "\r\n\r\nWARC/1.1\r\n\0"), None),
        ((7, "http://a.example/" + "long/" * 3000, "big " * 2_000_000), None),
    ]
    pages_df = table(spark, [page for page, _ in pages_with_original_ids], PAGE_SCHEMA)
    folder = str(tmp_path)
    write_archives(
        pages_df,
        folder,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        max_file_bytes=600,
        block_lines=2,
    )
    captures_df = read_captures(
        find_captures(pages_df, folder, id_col="page_id"), folder
    )
    expected = [
        (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            "2024-05-06T00:00:00Z",
            (html or "").encode(),
        )
        for (page_id, _, html), original_id in pages_with_original_ids
    ]
    assert_rows(captures_df.drop("url"), expected)
    url_matches_df = find_captures(
        spark.sql("SELECT 'http://A.example:80' AS url"), folder
    )
    assert_rows(url_matches_df.select("page_id"), [(-5,), (-5,), (1,)])

    archives = list(tmp_path.glob("archives/*.warc.gz"))
    records = [headers for path in archives for headers in read_warc_headers(path)]
    response_ids = {
        headers["WARC-Record-ID"]
        for headers in records
        if headers["WARC-Type"] == "response"
    }
    assert (len(records), len(archives) > 3) == (10, True)
    assert all(
        headers["WARC-Refers-To"] in response_ids
        for headers in records
        if headers["WARC-Type"] == "revisit"
    )


def test_handles_skewed_payloads_and_urls(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONFIG)
    rows = [
        (n, f"http://a.example/{n % 3 and n}", f"{COPIED}{n % 3 and n}")
        for n in range(3000)
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)),
        str(tmp_path),
        get_sql_definition("archived_pages"),
        ["pages"],
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    captures_df = find_captures(
        spark.sql("SELECT 'http://a.example/' AS url"), str(tmp_path)
    )
    assert read_captures(captures_df, str(tmp_path)).isEmpty()


def test_prefix_search_spans_blocks_and_partitions(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(11)
    entries = [
        ("ab" if n % 3 == 0 else "".join(rng.choices("abé�😀", k=3)), str(n))
        for n in range(600)
    ]
    write_index(
        spark.createDataFrame(entries, "key string, entry string"),
        str(tmp_path),
        block_lines=7,
    )
    prefixes = ["", "a", "ab", "aba", "😀", "�😀", "absent", "!", "😀😀😀😀"]
    matches_df = search_index(
        spark.createDataFrame([(prefix,) for prefix in prefixes], "prefix string"),
        str(tmp_path),
    )
    assert_rows(
        matches_df,
        [
            (prefix, *entry)
            for prefix in prefixes
            for entry in entries
            if entry[0].startswith(prefix)
        ],
    )


def test_search_reads_only_candidate_blocks(spark, tmp_path):
    write_index(
        spark.range(100, 200).selectExpr("string(id) AS key", "'entry' AS entry"),
        str(tmp_path),
        10,
    )
    (index_file,) = tmp_path.glob("index/*.cdx.gz")
    # Corrupt the first block so that any search that reads it fails.
    index_file.write_bytes(b"damaged" + index_file.read_bytes()[7:])
    assert search_index(spark.sql("SELECT '11' AS prefix"), str(tmp_path)).count() == 10
    with pytest.raises(Exception, match="gzip"):
        search_index(spark.sql("SELECT '109' AS prefix"), str(tmp_path)).collect()


def test_fails_before_writing_if_archives_exist(spark, tmp_path):
    pages_df = table(spark, [(1, "http://example.com/", COPIED)], PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@www.Shop.Example.com:443/A?y=2&x=1#top": "com,example,shop)/a?x=1&y=2",
        "http://example.com.:8080": "com,example:8080)/",
        "example.org/a b?": "org,example)/a%20b",
        "http://192.0.2.7/": "192.0.2.7)/",
        "http://[2001:db8::1]:80/": "[2001:db8::1])/",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_rows(urls_df.select("url", url_key("url")), expected_keys.items())
