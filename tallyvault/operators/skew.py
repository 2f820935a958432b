"""Skew handling: avoid shuffling high-volume accounts and enforce a broadcast size limit.

Aggregations don't need this: they reduce an account to daily rows before partitioning by customer.
It is for results with one row per transaction, which cannot be pre-aggregated.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start
from tallyvault.sources.folders import stage

# Row limit for broadcast hints: about 50 MB for a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

# Accounts with at least BUSY_ROWS transactions are skewed. The top 1,000 are processed separately,
# so an account on the regular path is either small or holds at most about 0.1% of the ledger.
BUSY_ROWS = 20_000
MAX_BUSY_ACCOUNTS = 1_000

# The number of ids tracked per sketch, and the parallelism for merging the sketches.
_TRACKED_ACCOUNTS = 6_000
_SKETCH_LANES = 128


def broadcast_if_within_limit(rows: DataFrame, row_bound: int) -> DataFrame:
    """Add a broadcast hint if ``row_bound``, a guaranteed upper bound, is within the row limit."""
    return F.broadcast(rows) if row_bound <= MAX_BROADCAST_ROWS else rows


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is within the row limit. File footers make the count cheap."""
    return broadcast_if_within_limit(stored_df, stored_df.count())


@dataclass(frozen=True)
class SkewedAccounts:
    """Skewed customer ids, possibly including null, and an upper bound on their customer-days.

    ``month_starts`` holds the first day of each ledger month, in days since the Unix epoch. Compute
    this once per ledger and pass it to each operator that needs it.
    """

    customer_ids: tuple[int | None, ...]
    day_bound: int
    month_starts: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.customer_ids)

    @property
    def months(self) -> Column:
        """An array of all months with at least one transaction."""
        start_dates = [
            F.date_from_unix_date(F.lit(start)) for start in self.month_starts
        ]
        return F.array(*start_dates).cast("array<date>")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by account into a (non-skewed, skewed) pair of DataFrames."""
        customer_id = F.col("customer_id")
        in_skewed_ids = customer_id.isin(
            [key for key in self.customer_ids if key is not None]
        )
        if None in self.customer_ids:
            is_skewed = customer_id.isNull() | in_skewed_ids
        else:
            is_skewed = customer_id.isNotNull() & in_skewed_ids
        return rows.filter(~is_skewed), rows.filter(is_skewed)

    def as_lookup(self, daily_df: DataFrame) -> DataFrame:
        """Prepare a table with at most one row per skewed account and day for a lookup join.

        A single outlier date can inflate the bound. The table is then staged and counted, and if
        it really is too large to broadcast, Spark can split the shuffle join's skewed partitions.
        """
        if self.day_bound <= MAX_BROADCAST_ROWS:
            return F.broadcast(daily_df)
        return broadcast_if_small(stage(daily_df))


def find_skewed_accounts(
    ledger: DataFrame, busy_rows: int = BUSY_ROWS
) -> SkewedAccounts:
    """Detect skewed accounts in one ledger scan. This affects query plans, never their results.

    Uses frequent-item sketches because an exact count per customer would shuffle every id.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("customer_id"),
        F.lit(MAX_BUSY_ACCOUNTS),
        F.lit(_TRACKED_ACCOUNTS),
    )
    buckets = (
        ledger.groupBy(F.pmod(F.spark_partition_id(), _SKETCH_LANES))
        .agg(
            top_k.alias("frequent"),
            F.min(F.unix_date("txn_date")).alias("first_day"),
            F.max(F.unix_date("txn_date")).alias("last_day"),
            F.collect_set(F.unix_date(month_start("txn_date"))).alias("months"),
        )
        .collect()
    )
    counts = Counter()
    for bucket in buckets:
        counts.update(dict(bucket.frequent))
    skewed_ids = tuple(
        key for key, n in counts.most_common(MAX_BUSY_ACCOUNTS) if n >= busy_rows
    )
    days = [
        day
        for bucket in buckets
        for day in (bucket.first_day, bucket.last_day)
        if day is not None
    ]
    days_including_null = max(days, default=0) - min(days, default=0) + 2
    months = {month for bucket in buckets for month in bucket.months}
    return SkewedAccounts(
        skewed_ids, len(skewed_ids) * days_including_null, tuple(sorted(months))
    )
