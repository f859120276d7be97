"""Web archives in the WARC format, with a two-level index of their captures."""

from salesmart.llm.warc.archives import find_captures, read_captures, write_archives
from salesmart.llm.warc.capture_index import search_index
from salesmart.llm.warc.url_keys import url_key

__all__ = [
    "find_captures",
    "read_captures",
    "search_index",
    "url_key",
    "write_archives",
]
