"""Streaming jobs that incrementally update stored tables as order line files arrive.

Each ``refresh_`` function starts a query that processes all available data and then stops, so it can
be scheduled at any frequency. It resumes from its ``target`` folder without losing or
duplicating rows, and the matching ``read_`` function returns the stored table.

Late-arriving lines are always accepted, so there are no watermarks. State that grows with the number
of orders is therefore kept in Parquet tables rather than Spark's state store, which could never evict it.
"""

from salesmart.streaming.arrivals import arriving_rows
from salesmart.streaming.customers import read_repeat_buyers, refresh_repeat_buyers
from salesmart.streaming.marts import (
    read_fact_sales,
    read_order_lines,
    refresh_fact_sales,
    refresh_order_lines,
)
from salesmart.streaming.quality import read_cleaning_checks, refresh_cleaning_checks
from salesmart.streaming.revenue import (
    read_corrected_revenue,
    read_daily_sales,
    read_regional_trends,
    refresh_corrected_revenue,
    refresh_daily_sales,
    refresh_regional_trends,
)

__all__ = [
    "arriving_rows",
    "read_cleaning_checks",
    "read_corrected_revenue",
    "read_daily_sales",
    "read_fact_sales",
    "read_order_lines",
    "read_regional_trends",
    "read_repeat_buyers",
    "refresh_cleaning_checks",
    "refresh_corrected_revenue",
    "refresh_daily_sales",
    "refresh_fact_sales",
    "refresh_order_lines",
    "refresh_regional_trends",
    "refresh_repeat_buyers",
]
