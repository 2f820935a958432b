"""Jobs that guarantee a sort order return their rows in that order."""

import pyarrow.parquet as pq
import pytest

from tallyvault.catalog import JOBS


def nulls_first(value):
    return (value is not None, value)


@pytest.mark.parametrize(
    "name",
    [
        "assignments_by_region",
        "customers_by_region",
        "monthly_engaged_customers",
        "allocation_previous_month",
        "allocation_average",
        "allocation_realtime",
        "allocation_interest",
        "daily_volume",
    ],
)
def test_result_is_sorted_by_first_column(spark, small_dir, name):
    keys = [row[0] for row in JOBS[name].run(spark, small_dir).collect()]
    assert len(keys) > 4 and keys == sorted(keys, key=nulls_first)


def test_nodes_are_sorted_by_open_stay_share(spark, small_dir):
    keys = [
        (
            row.open_stays / row.stay_count,
            nulls_first(row.region_id),
            nulls_first(row.node_id),
        )
        for row in JOBS["nodes_by_open_share"].run(spark, small_dir).collect()
    ]
    assert len(keys) > 4 and keys == sorted(keys)


def test_allocation_report_writes_and_returns_rows_sorted_by_month(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = JOBS["allocation_report"].run(session, small_dir, tmp_path).collect()
    part_files = sorted(tmp_path.glob("monthly_allocation.parquet/part-*"))
    stored_months = [
        month
        for file in part_files
        for month in pq.read_table(file)["txn_month"].to_pylist()
    ]
    assert len(part_files) > 1
    assert (
        [row.txn_month for row in rows]
        == stored_months
        == sorted(stored_months, key=nulls_first)
    )
