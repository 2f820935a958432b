"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Supports Parquet predicate pushdown."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])
