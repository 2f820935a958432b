"""Strict parsing of strings into integers and dates.

A plain cast is too lenient for ingestion: it accepts ``2024-2`` and ``2024-02-16 00:00:00`` as
dates and trims tabs around numbers. These parsers ignore only leading and trailing spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"\A *[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} *\z"


def is_integer(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign, regardless of magnitude."""
    return text.rlike(INTEGER_PATTERN)


def to_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer of the given type, returning null if malformed or out of range."""
    return F.when(is_integer(text), text.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid or before the year 1000."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
