"""SURT-style URL sort keys. Host labels are reversed so that a domain's pages sort together."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

_URL = (
    r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(\[[^\]/?#]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_IP_ADDRESS = r"^([\d.]+|\[.*)$"
_DEFAULT_PORTS = ("http:80", "https:443")


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL into a key: ``https://www.Example.com/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``.

    Ignores case, scheme, user info, a leading ``www``, default ports, query parameter order and the fragment. Spaces
    and control characters become ``%20``, so a key is a single token. A null URL maps to the empty key.
    """
    cleaned = regexp_replace(
        lower(collate(trim(url), "UNICODE")).cast("string"), r"[\x00-\x20]", "%20"
    )
    scheme, host, port, path, query = (
        regexp_extract(cleaned, _URL, group) for group in range(1, 6)
    )
    reversed_host = array_join(reverse(array_remove(split(host, r"\."), "")), ",")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        when(host.rlike(_IP_ADDRESS), host).otherwise(reversed_host),
        when(concat(scheme, port).isin(*_DEFAULT_PORTS), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )
    return coalesce(key, lit(""))


def capture_key(url: Column | str, page_id: Column | None) -> Column:
    """Return a capture's index key or, if ``page_id`` is None, the key prefix shared by all captures of the URL."""
    id_suffix = (
        lit("")
        if page_id is None
        else coalesce(lpad(F.hex(page_id.cast("long")), 16, "0"), lit("-"))
    )
    return concat(url_key(url), lit(" "), id_suffix)
