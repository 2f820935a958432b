"""Account views of the ledger, with a balance defined for every calendar day."""

import copy
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.dates import days_inclusive, month_start
from tallyvault.functions.money import DEPOSIT, floor_at_zero, signed_by_credit_list
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.spread import group_by_high_cardinality, spread
from tallyvault.functions.windows import customer_window, cumulative_frame
from tallyvault.operators.series import forward_fill_months, explode_by_month

# A transaction counts toward a balance only if all of these columns are non-null.
REQUIRED_COLUMNS = ("customer_id", "txn_date", "txn_amount")

# Additive measures that are summed per day or month.
FLOW_COLUMNS = ("net", "deposits", "txn_count")


def get_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Drop incomplete rows and add the signed amount as ``net``; only deposits are credits."""
    return transactions.filter(all_not_null(*REQUIRED_COLUMNS)).withColumn(
        "net", signed_by_credit_list()
    )


def running_balance_by(period: str) -> Column:
    """Return the running sum of ``net``. Rows must be unique per customer and ``period``."""
    return F.sum("net").over(cumulative_frame(customer_window(period)))


def storage_change() -> Column:
    """Return the storage delta caused by a row's ``net``, given its resulting ``balance``."""
    balance = F.col("balance")
    return floor_at_zero(balance) - floor_at_zero(balance - F.col("net"))


class Accounts:
    """Lazy daily and monthly views of the valid transactions.

    An account spans from its first transaction to ``as_of``, which defaults to the end of the
    ledger's last month. Later transactions are excluded. Every view aggregates postings by day or
    month before partitioning by customer, so even the busiest account's window partition holds at
    most one row per day.
    """

    def __init__(self, ledger: DataFrame, as_of: date | None = None):
        self.as_of = as_of
        valid_df = get_valid_transactions(
            ledger if as_of is None else ledger.filter(F.col("txn_date") <= as_of)
        )
        self.postings = valid_df.select(
            "customer_id",
            F.col("txn_date").alias("day"),
            "net",
            F.when(F.col("txn_type") == DEPOSIT, F.col("net"))
            .otherwise(0)
            .alias("deposits"),
            F.lit(1).alias("txn_count"),
        )
        self._days = self.postings.select("day")
        self._is_summed = False

    @property
    def first_posting_day(self) -> Column:
        """The earliest day with a posting."""
        return self._days.agg(F.min("day")).scalar()

    @property
    def first_day(self) -> Column:
        """The first day of the earliest month with a posting."""
        return month_start(self.first_posting_day)

    @property
    def last_posting_day(self) -> Column:
        """The latest day with a posting."""
        return self._days.agg(F.max("day")).scalar()

    @property
    def last_day(self) -> Column:
        """The end date shared by all accounts."""
        return (
            F.last_day(self.last_posting_day)
            if self.as_of is None
            else F.lit(self.as_of)
        )

    @property
    def months(self) -> Column:
        """An array of all calendar months from ``first_day`` to ``last_day``."""
        end_date = F.max("day") if self.as_of is None else F.lit(self.as_of)
        months = F.sequence(
            month_start(F.min("day")), end_date, F.expr("INTERVAL 1 MONTH")
        )
        return self._days.agg(months).scalar()

    def day_flows(self) -> DataFrame:
        """Sum ``FLOW_COLUMNS`` per customer and active ``day``."""
        if self._is_summed:
            return self.postings
        return group_by_high_cardinality(self.postings, "customer_id", "day").agg(
            *_sum_columns(FLOW_COLUMNS)
        )

    def summed_by_day(self) -> "Accounts":
        """Return these accounts pre-aggregated to one posting per customer and day.

        Views used in the same query plan reuse a single ledger scan and its shuffles.
        """
        if self._is_summed:
            return self
        aggregated = copy.copy(self)
        aggregated.postings = spread(self.day_flows(), "customer_id")
        aggregated._is_summed = True
        return aggregated

    def active_days(self) -> DataFrame:
        """Return ``day_flows`` with the end-of-day ``balance``."""
        return (
            self.summed_by_day()
            .day_flows()
            .withColumn("balance", running_balance_by("day"))
        )

    def runs(self) -> DataFrame:
        """Return ``active_days`` as constant-balance intervals, ``first_day`` to ``last_day``."""
        next_day = F.lead("day").over(customer_window("day"))
        return (
            self.active_days()
            .withColumn("next_day", next_day)
            .withColumn(
                "last_day", F.coalesce(F.date_sub("next_day", 1), self.last_day)
            )
            .withColumnRenamed("day", "first_day")
        )

    def month_runs(self) -> DataFrame:
        """Split ``runs`` by ``month`` and add ``days``; only a run's first row keeps its flows."""
        runs_df = self.runs().withColumn("month", month_start("first_day"))
        return (
            explode_by_month(runs_df, F.col("last_day"), FLOW_COLUMNS)
            .withColumns(
                {
                    "first_day": F.greatest("first_day", "month"),
                    "last_day": F.least("last_day", F.last_day("month")),
                }
            )
            .withColumn("days", days_inclusive("first_day", "last_day"))
        )

    def active_months(
        self, extra_flows: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Sum all flows per customer and active month, and add the closing ``balance``."""
        extra_flows = dict(extra_flows or {})
        return (
            self.postings.withColumn("month", month_start("day"))
            .withColumns(extra_flows)
            .groupBy("customer_id", "month")
            .agg(*_sum_columns([*FLOW_COLUMNS, *extra_flows]))
            .withColumn("balance", running_balance_by("month"))
        )

    def all_months(self, extra_flows: Mapping[str, Column] | None = None) -> DataFrame:
        """Return ``active_months`` with balances forward-filled through idle months."""
        flow_columns = [*FLOW_COLUMNS, *(extra_flows or {})]
        return forward_fill_months(
            self.active_months(extra_flows),
            ["customer_id"],
            flow_columns,
            self.last_day,
        )

    def final_balances(self) -> DataFrame:
        """Return each customer's ``balance`` after all postings."""
        return self.postings.groupBy("customer_id").agg(F.sum("net").alias("balance"))


class BalancedAccounts(Accounts):
    """Accounts over a ledger with one row per customer and day and a precomputed ``balance``.

    ``active_days`` needs no shuffle. If the data is clustered by customer, rows are also reduced
    to monthly totals map-side during the scan.
    """

    def __init__(self, daily_ledger: DataFrame, as_of: date | None = None):
        super().__init__(daily_ledger, as_of)
        filtered_df = (
            daily_ledger
            if as_of is None
            else daily_ledger.filter(F.col("txn_date") <= as_of)
        )
        self._balances = get_valid_transactions(filtered_df).withColumnRenamed(
            "txn_date", "day"
        )
        self._is_summed = True

    def active_days(self) -> DataFrame:
        """Return the precomputed ``net`` and closing ``balance`` per customer and active ``day``."""
        return self._balances.select("customer_id", "day", "net", "balance")

    def active_months(
        self, extra_flows: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return ``Accounts.active_months``, with sort parallelism scaled to the ledger size."""
        flows_df = super().active_months(extra_flows).drop("balance")
        return spread(flows_df, "customer_id").withColumn(
            "balance", running_balance_by("month")
        )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
