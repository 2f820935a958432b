"""Idempotent loading of the three core tables from SQL dump scripts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyvault.functions.windows import preceding_frame
from tallyvault.operators.dumps import sample_block_boundaries, parse_dump_tuples
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.schemas import CORE_TABLES, DUMP_LINES, SCHEMAS
from tallyvault.sources.store import Store, get_quarantine_name

TUPLES = "dump_tuples"
LOADED_DUMPS = "loaded_dumps"

# Progress key for the counter incremented whenever a script load changes the core tables.
LOAD_NUMBER = "script_load"


def read_script_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.sql`` files as ``dump_lines``, with each file's path as its ``dump_name``.

    Large files are read in splits. ``line_id`` is the split's byte offset across the concatenated
    files plus the row number within the split, so no single task has to number a whole file.
    """
    dump_name = F.col("_metadata.file_path").alias("dump_name")
    file_start = F.zeroifnull(
        F.sum("length").over(preceding_frame(Window.orderBy("dump_name")))
    )
    files_df = spark.read.format("binaryFile").load(path).select(dump_name, "length")
    split_row_number = F.row_number().over(
        Window.partitionBy("dump_name", "offset").orderBy("read_order")
    )
    return (
        spark.read.text(path)
        .filter(F.col("value") != "")
        .select(
            dump_name,
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
        .withColumn("place", split_row_number)
        .join(
            broadcast_if_small(files_df.withColumn("file_start", file_start)),
            "dump_name",
        )
        .withColumn("line_id", F.col("file_start") + F.col("offset") + F.col("place"))
        .select(SCHEMAS[DUMP_LINES].names)
    )


def load_scripts(store: Store, lines_df: DataFrame) -> None:
    """Load every new ``dump_name`` in a single commit.

    The lines are parsed once into the ``dump_tuples`` table, from which the core tables and the
    quarantine table are derived.
    """
    new_df = store.unseen(lines_df, LOADED_DUMPS, "dump_name")
    if store.has(LOADED_DUMPS) and new_df.isEmpty():
        return
    with store.commit() as commit:
        tuples_df = commit.append(
            TUPLES, parse_dump_tuples(new_df, sample_block_boundaries(lines_df))
        )
        is_loaded = F.col("loaded")
        table_name = F.col("table_name")
        rejected_df = tuples_df.filter(~is_loaded).select(
            "dump_name", "line_id", "tuple_no", table_name, "tuple_text", "reason"
        )
        commit.append_all(
            {
                table: tuples_df.filter(is_loaded & (table_name == table)).select(
                    SCHEMAS[table].names
                )
                for table in CORE_TABLES
            }
            | {
                get_quarantine_name(DUMP_LINES): rejected_df,
                LOADED_DUMPS: new_df.select("dump_name").distinct(),
            }
        )
        commit.progress[LOAD_NUMBER] = store.progress(LOAD_NUMBER) + 1
