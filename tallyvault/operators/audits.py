"""Data quality checks to run on the ledger and stay history before reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.money import KNOWN_TYPES
from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.spread import group_by_high_cardinality, spread
from tallyvault.functions.stays import PLACEMENT_KEYS, end_or_open
from tallyvault.functions.windows import preceding_frame, customer_window
from tallyvault.operators.skew import broadcast_if_within_limit
from tallyvault.sources.schemas import LEDGER, SCHEMAS, STAYS


def _count_row_copies(df: DataFrame, table: str) -> DataFrame:
    return group_by_high_cardinality(df, *SCHEMAS[table].names).agg(
        F.count("*").alias("copies")
    )


def _copies_if(condition: Column) -> Column:
    return F.when(condition, F.col("copies")).otherwise(0)


def _sum_metrics(metrics: dict[str, Column]) -> list[Column]:
    return [F.zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()]


def ledger_audit(ledger: DataFrame, stays: DataFrame) -> DataFrame:
    """Return one row per check with its count of matching ledger rows. A row may match several."""
    customer_id = F.col("customer_id")
    txn_date = F.col("txn_date")
    txn_type = F.col("txn_type")
    amount = F.col("txn_amount")
    row_checks = {
        "all_rows": F.col("copies"),
        "null_customer": _copies_if(customer_id.isNull()),
        "null_date": _copies_if(txn_date.isNull()),
        "null_type": _copies_if(txn_type.isNull()),
        "null_amount": _copies_if(amount.isNull()),
        "zero_amount": _copies_if(amount == 0),
        "negative_amount": _copies_if(amount < 0),
        "unknown_type": _copies_if(~txn_type.isin(*KNOWN_TYPES)),
        "repeated": F.col("copies") - 1,
    }
    stay_checks = {
        "no_stays": _copies_if(F.col("has_stays").isNull()),
        "before_first_stay": _copies_if(txn_date < F.col("first_stay")),
    }
    first_stays = stays.groupBy(customer_id).agg(
        F.min("start_date").alias("first_stay"), F.lit(True).alias("has_stays")
    )
    customer_days = (
        group_by_high_cardinality(
            ledger.filter(customer_id.isNotNull()), "customer_id", "txn_date"
        )
        .agg(F.count("*").alias("copies"))
        .transform(spread, "customer_id")
        .join(first_stays, "customer_id", "left")
    )

    def summarize_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        return df.agg(*_sum_metrics(checks)).unpivot(
            [], list(checks), "check_name", "row_count"
        )

    return summarize_checks(_count_row_copies(ledger, LEDGER), row_checks).unionByName(
        summarize_checks(customer_days, stay_checks)
    )


def stay_history_audit(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Count stays per customer and finding: null fields, reversed dates, unknown regions,
    duplicates, overlaps and preceding gaps.
    """
    start_date = F.col("start_date")
    is_complete = all_not_null(*PLACEMENT_KEYS)
    is_valid = is_complete & (end_or_open() >= start_date)
    row_findings = {
        "null_field": _copies_if(~is_complete),
        "reversed": _copies_if(F.col("end_date") < start_date),
        "unknown_region": _copies_if(
            F.col("region_id").isNotNull() & F.col("listed").isNull()
        ),
        "repeated": F.col("copies") - 1,
    }
    known_regions = regions.select("region_id", F.lit(True).alias("listed")).distinct()
    stats_by_start_date = (
        _count_row_copies(stays, STAYS)
        .join(
            broadcast_if_within_limit(known_regions, regions.count()),
            "region_id",
            "left",
        )
        .groupBy("customer_id", start_date)
        .agg(
            *_sum_metrics(row_findings),
            F.count_if(is_valid).alias("sound"),
            F.max(F.when(is_valid, end_or_open())).alias("reach"),
        )
    )
    # Among valid stays with the same start date, all but the first count as overlaps. Only the
    # first needs to be compared with earlier stays.
    previous_max_end = F.max("reach").over(preceding_frame(customer_window(start_date)))
    days_since_end = F.col("pause")
    has_valid_stay = F.col("sound") > 0
    findings = {name: F.col(name) for name in row_findings} | {
        "overlap": F.when(
            has_valid_stay, F.col("sound") - F.when(days_since_end <= 0, 0).otherwise(1)
        ),
        "gap": F.when(has_valid_stay & (days_since_end > 1), 1),
    }
    return (
        stats_by_start_date.withColumn(
            "pause", F.datediff(start_date, previous_max_end)
        )
        .groupBy("customer_id")
        .agg(*_sum_metrics(findings))
        .unpivot("customer_id", list(findings), "finding", "stay_count")
        .filter(F.col("stay_count") > 0)
    )
