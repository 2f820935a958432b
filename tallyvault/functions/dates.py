"""Date and time column expressions.

Plans represent a month by the date of its first day. Grouping by date is about twice as fast as
grouping by a formatted string, so the ``yyyy-MM`` label is applied last, after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` string, which sorts chronologically."""
    return F.date_format(date_col, "yyyy-MM")


def txn_month() -> Column:
    """Format the ``month`` column as the ``txn_month`` output label."""
    return month_label("month").alias("txn_month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def truncate_to_hour(ts_col: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert via the session time zone and shift hours that fall in a DST gap.
    """
    return F.timestamp_add(
        "HOUR", F.hour(ts_col), ts_col.cast("date").cast("timestamp_ntz")
    )
