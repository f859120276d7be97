"""Locale-independent text normalization.

By default, Spark's ``lower`` and ``upper`` follow the JVM locale, so an executor with a Turkish locale would turn
``I`` into a dotless ``ı``. With the ``UNICODE`` collation they use locale-independent case mappings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, lit, lower, trim, upper


def normalized_name(name: Column | str) -> Column:
    """Lowercase a name and replace null with an empty string. Spaces and accents are preserved."""
    return coalesce(lower(collate(name, "UNICODE")).cast("string"), lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a space-padded code, preserving nulls."""
    return upper(collate(trim(code), "UNICODE")).cast("string")
