"""Convert reallocation orders (moves) into stays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.functions.nulls import all_not_null
from tallyvault.functions.stays import NODE_KEYS, OPEN_END, PLACEMENT_KEYS, is_open
from tallyvault.functions.windows import customer_window
from tallyvault.operators.skew import broadcast_if_small


def move_precedence() -> Column:
    """Return a struct whose maximum is the effective move: latest start date, then last issued."""
    return F.struct("start_date", "issued_at", "move_id", *NODE_KEYS)


def get_current_nodes(moves: DataFrame) -> DataFrame:
    """Return each customer's latest node from complete moves in any order. Supports streaming."""
    return (
        moves.filter(all_not_null(*PLACEMENT_KEYS))
        .groupBy("customer_id")
        .agg(F.max(move_precedence()).alias("move"))
        .select(
            "customer_id",
            "move.region_id",
            "move.node_id",
            "move.start_date",
            "move.move_id",
        )
    )


def validate_moves(moves: DataFrame, stays: DataFrame) -> DataFrame:
    """Deduplicate moves and set a rejection ``reason`` on incomplete or outdated ones.

    A move is outdated if it starts on or before the start date of the customer's latest stay.
    """
    customer_day = F.struct("customer_id", "start_date").alias("customer_day")
    # Validate distinct customer-days so that a customer with many moves doesn't skew the join.
    outdated_days = (
        moves.select("customer_id", "start_date")
        .distinct()
        .join(
            stays.groupBy("customer_id").agg(F.max("start_date").alias("latest")),
            "customer_id",
        )
        .filter(F.col("start_date") <= F.col("latest"))
        .select(customer_day, F.lit("outdated").alias("reason"))
    )
    reason = F.when(all_not_null(*PLACEMENT_KEYS), F.col("reason")).otherwise(
        "incomplete"
    )
    return (
        moves.distinct()
        .select("*", customer_day)
        .join(outdated_days, "customer_day", "left")
        .select(*moves.columns, reason.alias("reason"))
    )


def build_stays_from_moves(moves: DataFrame) -> DataFrame:
    """Build one stay per customer and start date from accepted moves, each ending before the next.

    ``is_first`` flags each customer's earliest stay.
    """
    by_start = customer_window("start_date")
    end = F.coalesce(
        F.date_sub(F.lead("start_date").over(by_start), 1), F.lit(OPEN_END)
    )
    return (
        moves.groupBy("customer_id", "start_date")
        .agg(F.max(move_precedence()).alias("move"))
        .select(
            "customer_id",
            "move.region_id",
            "move.node_id",
            "start_date",
            end.alias("end_date"),
            (F.row_number().over(by_start) == 1).alias("is_first"),
        )
    )


def apply_moves(stays: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Append new stays and close each customer's open stays the day before their first new one.

    ``new_stays`` is the materialized output of ``build_stays_from_moves``.
    """
    close_dates = new_stays.filter("is_first").select(
        "customer_id", F.date_sub("start_date", 1).alias("handover")
    )
    end = F.coalesce(F.when(is_open(), F.col("handover")), "end_date")
    return (
        stays.join(broadcast_if_small(close_dates), "customer_id", "left")
        .select(*PLACEMENT_KEYS, end.alias("end_date"))
        .unionByName(new_stays.drop("is_first"))
    )
