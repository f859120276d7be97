"""Write pages to indexed WARC files with payload deduplication, and read them back by byte range."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    from_json,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from salesmart.llm.stages import map_rows, store, task_count
from salesmart.llm.warc.capture_index import has_index, search_index, write_index
from salesmart.llm.warc.records import (
    Record,
    build_response_record,
    build_revisit_record,
)
from salesmart.llm.warc.url_keys import capture_key
from salesmart.operators.lookups import lookup_join
from salesmart.sources import files
from salesmart.sources.scratch import drop_scratch_tables
from salesmart.sources.task_files import make_attempt_file_name, new_file, open_file

_LOCATION_COLUMNS = ["file", "offset", "length"]
_ORIGINAL_LOCATION_COLUMNS = [f"original_{name}" for name in _LOCATION_COLUMNS]
_WRITE_RESULT_SCHEMA = (
    "page_id long, url string, digest string, is_original boolean, is_revisit boolean, "
    "file string, offset long, length long"
)
_INDEX_ENTRY_SCHEMA = (
    "page_id long, url string, digest string, file string, offset long, length long, "
    "original_file string, original_offset long, original_length long"
)
_READ_RESULT_SCHEMA = "page_id long, url string, record_type string, refers_to long, captured_at string, payload binary"

# Records in the same byte range of this size are read by the same task.
_RANGE_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    block_lines: int = 1000,
    compression: int = 3,
) -> None:
    """Write and index one record per page under ``folder``, which must not already contain archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and the others get revisit records. A revisit's index entry also includes the location of that response.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL is archived as ``about:blank``
    and matched by a null URL lookup. Every row gets a record: rows that tie for the smallest id are all responses,
    and null ids sort last. Empty input produces an empty index. Other columns are ignored.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    if has_index(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} holds archives already")
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    rows = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        first_page.alias("original"), count("*").alias("pages")
    ).where(col("pages") > 1)
    originals = store(
        duplicates.select("digest", "original.*").toDF(
            "digest", "original_id", "original_url"
        ),
        "originals",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_records,
        folder=folder,
        date=date,
        max_file_bytes=max_file_bytes,
        compression=compression,
    )
    with_originals = lookup_join(rows, originals, ["digest"]).select(
        *rows.columns, "original_id", "original_url"
    )
    write_results = store(
        map_rows(with_originals, write_partition, _WRITE_RESULT_SCHEMA), "captures"
    )
    entries = store(_build_index_entries(write_results), "index-entries")
    write_index(entries, folder, block_lines)
    drop_scratch_tables(originals, write_results, entries)


def find_captures(
    urls: DataFrame, folder: str, *, url_col: str = "url", id_col: str | None = None
) -> DataFrame:
    """Return index entries for all captures of the given URLs, restricted to the given page ids if ``id_col`` is set.

    URLs are matched on ``url_key``. A capture requested more than once is returned only once.
    """
    prefix = capture_key(url_col, col(id_col) if id_col else None)
    matches = search_index(urls.select(prefix.alias("prefix")), folder)
    return matches.select(
        from_json("entry", _INDEX_ENTRY_SCHEMA).alias("entry")
    ).select("entry.*")


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records for the index entries returned by ``find_captures``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``captured_at`` and ``payload``. A revisit's payload
    is resolved from the response it refers to.
    """
    folder = files.qualify_path(captures.sparkSession, folder)
    range_bucket = floor(col("offset") / _RANGE_BYTES)
    locations = captures.select(
        *_LOCATION_COLUMNS, *_ORIGINAL_LOCATION_COLUMNS
    ).repartition(task_count(captures.sparkSession), "file", range_bucket)
    return map_rows(
        locations.sortWithinPartitions("file", "offset"),
        partial(_read_records, folder=folder),
        _READ_RESULT_SCHEMA,
    )


def _build_index_entries(write_results: DataFrame) -> DataFrame:
    original_locations = (
        write_results.where("is_original")
        .groupBy("digest")
        .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    original_locations = original_locations.select("digest", "place.*").toDF(
        "digest", *_ORIGINAL_LOCATION_COLUMNS
    )
    revisits = lookup_join(
        write_results.where("is_revisit"), original_locations, ["digest"]
    )
    captures = revisits.unionByName(
        write_results.where(~col("is_revisit")), allowMissingColumns=True
    )
    entry = to_json(
        struct(
            "page_id", "url", "digest", *_LOCATION_COLUMNS, *_ORIGINAL_LOCATION_COLUMNS
        )
    )
    return captures.select(
        capture_key("url", col("page_id")).alias("key"), entry.alias("entry")
    )


def _write_records(
    rows: Iterator[tuple], folder: str, date: str, max_file_bytes: int, compression: int
) -> Iterator[tuple]:
    for first_row in rows:
        file_name = f"{make_attempt_file_name()}.warc.gz"
        offset = 0
        with new_file(files.join(folder, "archives", file_name)) as file:
            for page_id, url, payload, digest, original_id, original_url in chain(
                [first_row], rows
            ):
                is_revisit = original_id not in (None, page_id)
                if is_revisit:
                    record = build_revisit_record(
                        page_id,
                        url,
                        build_response_record(
                            original_id, original_url, date, digest, payload
                        ),
                    )
                else:
                    record = build_response_record(page_id, url, date, digest, payload)
                length = file.write(record.compressed(compression))
                yield page_id, url, digest, original_id is not None and not is_revisit, is_revisit, file_name, offset, length
                offset += length
                if offset >= max_file_bytes:
                    break


def _read_records(rows: Iterable[tuple], folder: str) -> Iterator[tuple]:
    open_archive = lru_cache(maxsize=16)(
        lambda file_name: open_file(files.join(folder, "archives", file_name))
    )

    def read_record(file_name: str, offset: int, length: int) -> Record:
        return Record.parse(open_archive(file_name).read_at(length, offset))

    read_original = lru_cache(maxsize=8)(read_record)
    for row in rows:
        record = response = read_record(*row[:3])
        record_type = record.fields["WARC-Type"]
        fields = record.fields
        if record_type == "revisit":
            response = read_original(*row[3:])
            if response.fields["WARC-Payload-Digest"] != fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"The index gives {fields['WARC-Record-ID']} an original with another payload"
                )
        refers_to = response.page_id if record_type == "revisit" else None
        yield record.page_id, fields["WARC-Target-URI"], record_type, refers_to, fields[
            "WARC-Date"
        ], response.payload
