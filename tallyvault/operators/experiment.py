"""Group assignment and analysis for the experiment comparing storage allocation options."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.dates import month_start, txn_month
from tallyvault.functions.money import daily_rate, floor_at_zero, to_wide_decimal
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.pairs import unpack_major, unpack_minor, pack_pair
from tallyvault.functions.spread import spread
from tallyvault.functions.windows import customer_window
from tallyvault.operators.accounts import Accounts, running_balance_by, storage_change
from tallyvault.operators.calendar_allocation import (
    compute_bank_daily_storage,
    monthly_grants,
    get_month_runs_with_allocations,
)
from tallyvault.operators.calendar_balances import WINDOW_DAYS
from tallyvault.operators.history import get_latest_regions
from tallyvault.operators.ranking import with_running_sums
from tallyvault.operators.series import accumulate_daily_deltas

MONTH_END, TRAILING_AVERAGE, REAL_TIME = 1, 2, 3
OPTION_NAMES = {
    MONTH_END: "previous month's closing balance",
    TRAILING_AVERAGE: "30-day average balance",
    REAL_TIME: "real time",
}

# The interest option has no experiment group, so it is ranked on its costs alone.
INTEREST_OPTION = 4
RANKED_OPTIONS = OPTION_NAMES | {INTEREST_OPTION: "daily interest"}

# Minimum absolute t statistic for a significant difference between groups (5%, two-sided).
T_CRITICAL_VALUE = 1.96

# Each region's assignment hashes are split by leading bits into 2**10 buckets for sorting.
_SLICE_BITS = 10


def deduplicate_enrolments(groups: DataFrame) -> DataFrame:
    """Keep each customer's earliest valid enrolment, breaking ties by lowest option number."""
    earliest_enrolment = F.min(
        pack_pair(F.unix_date("assigned_on"), F.col("option_no"))
    )
    return (
        groups.filter(all_not_null("customer_id", "assigned_on"))
        .filter(F.col("option_no").isin(*OPTION_NAMES))
        .groupBy("customer_id")
        .agg(
            unpack_minor(earliest_enrolment).alias("option_no"),
            F.date_from_unix_date(unpack_major(earliest_enrolment)).alias(
                "assigned_on"
            ),
        )
    )


def assign_experiment_groups(
    stays: DataFrame, groups: DataFrame, seed: int = 0
) -> DataFrame:
    """Assign unenrolled customers round-robin to three balanced groups, stratified by region.

    Customers are ordered by a seeded hash of their id, so the assignment is independent of id
    order and deterministic across runs and task retries.
    """
    assignment_hash = F.col("lottery")
    unassigned = (
        get_latest_regions(stays)
        .join(groups.select("customer_id").distinct(), "customer_id", "left_anti")
        .withColumns(
            {"lottery": F.xxhash64("customer_id", F.lit(seed)), "seat": F.lit(1)}
        )
    )
    ranked = with_running_sums(
        unassigned,
        keys=["region_id"],
        order=[assignment_hash, "customer_id"],
        measures=["seat"],
        bands=[F.shiftright(assignment_hash, 64 - _SLICE_BITS)],
    )
    # Offset the starting option per region so that remainders don't all go to the first option.
    position = F.col("seat_before") + F.hash("region_id", F.lit(seed))
    option_no = (F.pmod(position, len(OPTION_NAMES)) + 1).cast("int")
    return ranked.select("customer_id", "region_id", option_no.alias("option_no"))


def experiment_allocation(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each group's monthly member count and storage under its assigned option."""
    accounts = Accounts(ledger)
    option = F.col("option_no")
    member_since = F.col("member_since")
    first_full_month = F.date_add(F.last_day(F.date_sub("assigned_on", 1)), 1)
    members = deduplicate_enrolments(groups).withColumn(
        "member_since", first_full_month
    )

    allocations = (
        monthly_grants(accounts)
        .join(members, "customer_id")
        .filter(F.col("month") >= member_since)
        .groupBy(option, "month")
        .agg(
            F.sum("closing_grant").alias("closing"),
            F.sum(to_wide_decimal(F.col("window_grant"))).alias("window"),
        )
    )
    membership_deltas = members.select(
        option, member_since.alias("day"), F.lit(1).alias("customers")
    )
    # A member's existing storage is added to the group total on the day their membership starts.
    real_time_deltas = (
        accounts.day_flows()
        .join(members.filter(option == REAL_TIME), "customer_id")
        .withColumn("balance", running_balance_by("day"))
        .select(
            option,
            F.greatest("day", member_since).alias("day"),
            storage_change().alias("storage"),
        )
    )
    deltas = membership_deltas.unionByName(real_time_deltas, allowMissingColumns=True)
    monthly_peaks = (
        accumulate_daily_deltas(
            deltas,
            ["option_no"],
            ["customers", "storage"],
            accounts.first_day,
            accounts.last_day,
        )
        .filter(F.col("customers") > 0)
        .groupBy(option, month_start("day").alias("month"))
        .agg(F.max("customers").alias("customers"), F.max("storage").alias("peak"))
    )
    required_storage = (
        F.when(option == MONTH_END, F.col("closing").cast("double"))
        .when(option == TRAILING_AVERAGE, F.col("window").cast("double") / WINDOW_DAYS)
        .otherwise(F.col("peak").cast("double"))
    )
    return monthly_peaks.join(allocations, ["option_no", "month"], "left").select(
        txn_month(),
        option,
        "customers",
        F.zeroifnull(required_storage).alias("data_needed"),
    )


def compute_experiment_outcome(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each option's mean balance change since enrolment and Welch's t against option 1.

    Only the experiment period is read, and it is aggregated by day before the join on customer.
    """
    experiment_start = groups.agg(F.min("assigned_on")).scalar()
    return _compute_outcome_stats(
        Accounts(ledger.filter(F.col("txn_date") >= experiment_start)), groups
    )


def _compute_outcome_stats(accounts: Accounts, groups: DataFrame) -> DataFrame:
    flows = accounts.day_flows()
    enrolments = spread(deduplicate_enrolments(groups), "customer_id", like=flows)
    balance_change = F.zeroifnull(
        F.sum(F.when(F.col("day") >= F.col("assigned_on"), F.col("net")))
    )
    per_option = (
        enrolments.join(flows.hint("merge"), "customer_id", "left")
        .groupBy("customer_id", "option_no")
        .agg(balance_change.alias("change"))
        .groupBy("option_no")
        .agg(
            F.count("*").alias("customers"),
            F.avg("change").alias("mean_change"),
            (F.stddev_samp("change") / F.sqrt(F.count("*"))).alias("standard_error"),
        )
    )
    is_control = F.col("option_no") == MONTH_END
    control_stats = F.max(F.when(is_control, F.struct("mean_change", "standard_error")))
    t_statistic = F.try_divide(
        F.col("mean_change") - F.col("control.mean_change"),
        F.hypot("standard_error", "control.standard_error"),
    )
    return (
        per_option.withColumn("control", control_stats.over(Window.partitionBy()))
        .withColumn("t_vs_option_1", F.when(~is_control, t_statistic))
        .drop("control")
    )


@dataclass(frozen=True)
class ScoringWeights:
    """Score weights per percent of each metric. By default, shortfall weighs double capacity."""

    capacity: float = 1.0
    shortfall: float = 2.0
    balance: float = 1.0


def compute_option_costs(accounts: Accounts) -> DataFrame:
    """Compute each option's mean and peak capacity, and its capacity and shortfall over demand.

    Under the interest option, a customer's storage for a month is that month's simple interest.
    """
    storage = floor_at_zero(F.col("balance"))
    days = F.col("days")
    option = F.col("option_no")
    storage_days = F.sum(storage.cast("double") * days)
    allocations = {
        MONTH_END: F.col("closing_grant").cast("double"),
        TRAILING_AVERAGE: F.col("window_grant") / WINDOW_DAYS,
        INTEREST_OPTION: F.col("storage_days") * float(daily_rate()),
    }
    outcomes = [
        F.struct(
            F.lit(option_no).alias("option_no"),
            F.sum(F.when(F.col("last_day") == F.last_day("month"), allocation)).alias(
                "granted"
            ),
            F.sum(floor_at_zero(storage - allocation) * days).alias("shortfall"),
        )
        for option_no, allocation in allocations.items()
    ]
    monthly_outcomes = (
        get_month_runs_with_allocations(accounts)
        .withColumn(
            "storage_days",
            storage_days.over(customer_window("month_no").rangeBetween(0, 0)),
        )
        .groupBy("month")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("month", F.inline("outcomes"))
    )
    monthly_demand = (
        compute_bank_daily_storage(accounts)
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.col("storage").cast("double")).alias("need"),
            F.max("storage").cast("double").alias("peak"),
        )
        .withColumn("option_no", F.explode(F.lit(list(RANKED_OPTIONS))))
    )
    capacity = F.when(option == REAL_TIME, F.col("peak")).otherwise(F.col("granted"))
    return (
        monthly_demand.join(monthly_outcomes, ["month", "option_no"], "left")
        .groupBy(option)
        .agg(
            (F.sum(capacity * days) / F.sum(days)).alias("mean_capacity"),
            F.max(capacity).alias("peak_capacity"),
            F.try_divide(F.sum(capacity * days), F.sum("need")).alias("capacity_ratio"),
            F.try_divide(F.sum(F.zeroifnull("shortfall")), F.sum("need")).alias(
                "unmet_share"
            ),
        )
    )


def recommend_allocation_option(
    ledger: DataFrame, groups: DataFrame, weights: ScoringWeights = ScoringWeights()
) -> DataFrame:
    """Rank the four options for management, best first, with their supporting metrics.

    Every scored metric is a ratio, so the weights apply on a common scale:

    * ``capacity_ratio``: provisioned storage divided by demand. Values above 1 are penalized.
    * ``unmet_share``: the fraction of that demand the option did not cover.
    * ``balance_lift``: the group's mean balance change minus option 1's, divided by the mean
      absolute balance. It is 0 unless the difference is statistically significant.

    All metrics derive from a single aggregation of the ledger by customer and day.
    """
    accounts = Accounts(ledger).summed_by_day()
    mean_abs_balance = accounts.final_balances().agg(F.avg(F.abs("balance"))).scalar()
    option = F.col("option_no")
    control_change = F.max(F.when(option == MONTH_END, F.col("mean_change")))
    is_significant = F.coalesce(
        F.abs("t_vs_option_1") >= T_CRITICAL_VALUE, F.lit(False)
    )
    lift = F.try_divide(
        F.col("mean_change") - F.col("control_change"), mean_abs_balance
    )
    score_terms = [
        weights.balance * F.col("balance_lift"),
        -weights.capacity * F.zeroifnull(F.col("capacity_ratio") - 1),
        -weights.shortfall * F.zeroifnull("unmet_share"),
    ]
    option_names = F.create_map(
        *[F.lit(part) for entry in RANKED_OPTIONS.items() for part in entry]
    )
    return (
        compute_option_costs(accounts)
        .join(_compute_outcome_stats(accounts, groups), "option_no", "left")
        .withColumn("control_change", control_change.over(Window.partitionBy()))
        .withColumn("balance_lift", F.zeroifnull(F.when(is_significant, lift)))
        .withColumn("score", sum(score_terms))
        .select(
            F.row_number()
            .over(Window.orderBy(F.desc("score"), option))
            .alias("rank_no"),
            option,
            option_names[option].alias("option_name"),
            "score",
            "mean_capacity",
            "peak_capacity",
            "capacity_ratio",
            "unmet_share",
            F.zeroifnull("customers").alias("trial_customers"),
            "mean_change",
            "t_vs_option_1",
            is_significant.alias("effect_is_significant"),
            "balance_lift",
        )
    )
