"""Every job with a reference SQL query returns exactly the same result as that query."""

import re
from contextlib import contextmanager
from functools import partial

import pytest

from tallyvault.catalog import JOBS
from tallyvault.session import run_concurrently
from tests.compare import assert_matches_sql
from tests.executed import executions


@contextmanager
def only_built_in_steps(spark, name: str):
    """Fail if any query, write or micro-batch in the block uses a cross join or a Python UDF.

    The only exception is the pre-shuffle deduplication step in streaming jobs.
    """
    with executions(spark) as queries:
        yield
    plans = "".join(query.physicalPlanDescription() for query in queries)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|GroupsInArrow", plans
    )
    arrow_udfs = re.findall(r"\) MapInArrow\n.*\nArguments: (\w+)", plans)
    assert set(arrow_udfs) <= (
        {"without_nearby_copies"} if JOBS[name].topic == "live" else set()
    )
    assert ("MapInArrow" in plans) == bool(arrow_udfs)


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if job.sql])
def test_job_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    def assert_job_matches_sql(data_dir: str) -> None:
        try:
            assert_matches_sql(
                JOBS[name].run(spark, data_dir), JOBS[name].sql, data_dir
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    data_dirs = (small_dir, awkward_dir, empty_dir)
    with only_built_in_steps(spark, name):
        run_concurrently(
            spark, [partial(assert_job_matches_sql, data_dir) for data_dir in data_dirs]
        )


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if not job.sql])
def test_job_without_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    with only_built_in_steps(spark, name):
        edge_case_result, empty_result = (
            JOBS[name].run(spark, data_dir) for data_dir in (awkward_dir, empty_dir)
        )
    assert edge_case_result.dtypes == empty_result.dtypes
    assert len(edge_case_result.collect()) > len(empty_result.collect())
