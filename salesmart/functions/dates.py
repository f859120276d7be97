"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, month, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of the month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for month differences and window range frames."""
    return year(date_col) * 12 + month(date_col) - 1


def local_timestamp(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock value of ``timestamp``."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate that supports Parquet pushdown. Uses a SQL string because the list can be large."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)
