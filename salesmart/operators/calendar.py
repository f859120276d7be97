"""Gap filling for daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence


def fill_calendar(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per ``calendar_date`` from the first to the last input date. Input dates must be unique.

    Missing dates are forward-filled from the previous row, whose ``date_col`` value they keep.
    """
    fill_end_date = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), col(date_col)
    )
    date_ranges = daily_df.withColumn(
        "calendar_date", sequence(date_col, fill_end_date)
    )
    return date_ranges.withColumn("calendar_date", explode("calendar_date"))
