"""Column expressions for a stay: the period during which a customer is assigned to a node."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# An open-ended stay has a null end date or a sentinel date in the year 9999.
OPEN_YEAR_START = date(9999, 1, 1)
OPEN_END = date(9999, 12, 31)

# Node ids are only unique within a region, so nodes need a composite key.
NODE_KEYS = ("region_id", "node_id")

# Columns required to identify the customer, node and start date of a stay or move.
PLACEMENT_KEYS = ("customer_id", *NODE_KEYS, "start_date")


def is_open() -> Column:
    """Return whether the stay is open-ended. Unlike ``year()``, ranges push down to Parquet."""
    end = F.col("end_date")
    return end.isNull() | end.between(OPEN_YEAR_START, OPEN_END)


def stay_length() -> Column:
    """Return end minus start in days: 0 for a one-day stay, negative for reversed dates."""
    return F.datediff("end_date", "start_date")


def end_or_open() -> Column:
    """Return ``end_date``, defaulting to ``OPEN_END`` when null."""
    return F.coalesce("end_date", F.lit(OPEN_END))
