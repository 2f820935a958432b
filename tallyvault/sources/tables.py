"""Read source tables and write results as ``<directory>/<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyvault.session import run_concurrently
from tallyvault.sources.folders import Location, make_unique_path
from tallyvault.sources.schemas import LEDGER, REGIONS, SCHEMAS, STAYS, validate_schema
from tallyvault.sources.store import Store


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``. It may be a single file or a directory."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns from a ``Store``, falling back to plain Parquet.

    The stored schema is validated first. Forcing the declared schema on the reader would fill
    missing columns with nulls and surface type mismatches only during task execution.
    """
    store = Store(spark, data_dir)
    path = table_path(data_dir, name)
    if store.has(name):
        rows = store.read(name)
    elif Location(spark, path).exists():
        rows = spark.read.parquet(path)
    else:
        raise FileNotFoundError(f"table {name} is not in {data_dir}")
    validate_schema(name, rows.schema)
    return rows.select(SCHEMAS[name].names)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regions table."""
    return read_table(spark, data_dir, REGIONS)


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of customer-to-node assignments."""
    return read_table(spark, data_dir, STAYS)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer transactions table."""
    return read_table(spark, data_dir, LEDGER)


def create_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a new table and read it back. The table must not already exist."""
    spark = rows.sparkSession
    path = table_path(out_dir, name)
    if Location(spark, path).exists():
        raise FileExistsError(f"table {name} is already in {out_dir}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_report(
    rows: DataFrame, out_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a report table and read it back.

    With ``partition_by``, dynamic partition overwrite replaces only the partitions present in
    ``rows``. Without ``out_dir``, the table is written to a new directory on shared storage.
    """
    spark = rows.sparkSession
    path = table_path(out_dir or make_unique_path(spark, "results"), name)
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def replace_reports(
    spark: SparkSession, results: dict[str, DataFrame], out_dir: str | None
) -> dict[str, DataFrame]:
    """Run ``replace_report`` concurrently for multiple results in the same output directory."""
    out_dir = out_dir or make_unique_path(spark, "results")
    writes = [
        partial(replace_report, rows, out_dir, name) for name, rows in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, writes)))
