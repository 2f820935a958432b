"""Parse typed rows from the lines of SQL dump files.

This supports only the dump format, not general SQL. A line starting with ``INSERT INTO`` sets the
table for the lines that follow. A line that starts like a tuple is parsed as tuples, whose values
must be ``NULL`` or quoted and contain no commas or parentheses. Other lines are skipped.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyvault.functions.windows import cumulative_frame
from tallyvault.operators.conform import validate_rows
from tallyvault.sources.schemas import CORE_TABLES, SCHEMAS

# Dump format: a header and its table name, innermost parentheses, and comma-terminated values.
HEADER_PREFIX = "INSERT INTO "
HEADER_PATTERN = r"^INSERT INTO +([^\s(]*)"
TUPLE_PATTERN = r"\(([^()]*)\)"
VALUES_PATTERN = r"\A(?: *(?:NULL|'[^,]*') *,)++\z"

MAX_BLOCKS = 100_000

# All columns of the core tables, deduplicated by name.
TUPLE_SCHEMA = StructType(
    list(
        {
            field.name: field for table in CORE_TABLES for field in SCHEMAS[table]
        }.values()
    )
)


def sample_block_boundaries(lines: DataFrame) -> list[int]:
    """Sample line ids that split the lines into similarly sized blocks, regardless of id spacing.

    Hash-based sampling selects about the square root of the line count, which balances block size
    against block count. The number of blocks is capped at roughly ``MAX_BLOCKS``.
    """
    line_count = lines.count()
    block_size = max(math.isqrt(line_count), line_count // MAX_BLOCKS, 1)
    sampled_ids = lines.filter(F.xxhash64("line_id") % block_size == 0).select(
        "line_id"
    )
    return [line_id for (line_id,) in sampled_ids.collect()]


def assign_blocks(lines: DataFrame, block_starts: Sequence[int]) -> DataFrame:
    """Add a ``block`` number that increments at each id in ``block_starts``, using binary search."""
    boundaries = F.from_json(F.lit(json.dumps(sorted(block_starts))), "array<bigint>")
    step_sizes = F.lit(
        [1 << bit for bit in reversed(range(len(block_starts).bit_length() or 1))]
    )

    def advance_search(block: Column, step: Column) -> Column:
        should_advance = F.get(boundaries, block + step - 1) <= F.col("line_id")
        return F.when(should_advance, block + step).otherwise(block)

    return lines.withColumn("block", F.aggregate(step_sizes, F.lit(0), advance_search))


def extract_tuple_lines(lines: DataFrame, block_starts: Sequence[int]) -> DataFrame:
    """Return the lines containing tuples, with the ``table_name`` of the last preceding header.

    One dump may make up most of the input. To avoid skew, headers are forward-filled within blocks
    of lines, and across blocks using a summary with a few rows per block.
    """
    line_text = F.col("line_text")
    header = F.col("header")
    header_table = F.when(
        line_text.startswith(HEADER_PREFIX),
        F.regexp_extract(line_text, HEADER_PATTERN, 1),
    )
    is_tuple_line = line_text.startswith("('") | line_text.startswith("(NULL")
    tagged_lines = (
        assign_blocks(lines, block_starts)
        .withColumn("header", header_table)
        .filter(header.isNotNull() | is_tuple_line)
    )

    def forward_fill_header(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.last(header, ignorenulls=True).over(cumulative_frame(window))

    # A block's tuple lines aggregate to one summary row with a null header_line, so it sorts first.
    inherited_headers = (
        tagged_lines.groupBy("dump_name", "block", header)
        .agg(F.max(F.when(header.isNotNull(), F.col("line_id"))).alias("header_line"))
        .withColumn(
            "carried", forward_fill_header(["dump_name"], ["block", "header_line"])
        )
        .filter(header.isNull())
        .select("dump_name", "block", "carried")
    )
    return (
        tagged_lines.withColumn(
            "in_block", forward_fill_header(["dump_name", "block"], ["line_id"])
        )
        .filter(header.isNull())
        .join(inherited_headers, ["dump_name", "block"])
        .withColumn(
            "table_name", F.nullif(F.coalesce("in_block", "carried"), F.lit(""))
        )
        .select("dump_name", "line_id", "table_name", line_text)
    )


def _select_by_table(values_by_table: dict[str, Column | int]) -> Column:
    table = F.col("table_name")
    return F.coalesce(
        *[F.when(table == name, value) for name, value in values_by_table.items()]
    )


def _with_raw_columns(tuples: DataFrame) -> DataFrame:
    """Unquote the ``cells`` and map them by position to the columns of the tuple's table."""
    max_columns = max(len(SCHEMAS[table]) for table in CORE_TABLES)
    cell_cols = [f"cell_{position}" for position in range(max_columns)]
    column_sources = defaultdict(dict)
    for table in CORE_TABLES:
        for column, cell_col in zip(SCHEMAS[table].names, cell_cols):
            column_sources[column][table] = F.col(cell_col)

    def unquote(cell: Column) -> Column:
        return F.when(
            cell.startswith("'"), F.substr(cell, F.lit(2), F.length(cell) - 2)
        )

    return (
        tuples.withColumns(
            {
                cell_col: F.trim(F.get("cells", i))
                for i, cell_col in enumerate(cell_cols)
            }
        )
        .withColumns({cell_col: unquote(F.col(cell_col)) for cell_col in cell_cols})
        .withColumns(
            {
                column: _select_by_table(cells)
                for column, cells in column_sources.items()
            }
        )
    )


def parse_dump_tuples(lines: DataFrame, block_starts: Sequence[int]) -> DataFrame:
    """Return one row per tuple: typed values if ``loaded``, else ``tuple_text`` and ``reason``."""
    tuples = F.posexplode(F.regexp_extract_all("line_text", F.lit(TUPLE_PATTERN), 1))
    raw_rows = (
        extract_tuple_lines(lines, block_starts)
        .select(
            "dump_name", "line_id", "table_name", tuples.alias("index", "tuple_text")
        )
        .withColumn("cells", F.split("tuple_text", ","))
        .transform(_with_raw_columns)
    )
    expected_value_count = _select_by_table(
        {table: len(SCHEMAS[table]) for table in CORE_TABLES}
    )
    reason = (
        F.when(F.col("table_name").isNull(), "no_table")
        .when(expected_value_count.isNull(), "unknown_table")
        .when(F.size("cells") != expected_value_count, "wrong_value_count")
        .when(
            ~F.concat("tuple_text", F.lit(",")).rlike(VALUES_PATTERN), "unquoted_value"
        )
        .otherwise(F.col("reason"))
    )
    is_valid = F.col("reason").isNull()
    return (
        validate_rows(raw_rows, TUPLE_SCHEMA)
        .withColumn("reason", reason)
        .select(
            "dump_name",
            "line_id",
            (F.col("index") + 1).alias("tuple_no"),
            "table_name",
            is_valid.alias("loaded"),
            *[
                F.when(is_valid, F.col("typed")[name]).alias(name)
                for name in TUPLE_SCHEMA.names
            ],
            F.when(~is_valid, F.col("tuple_text")).alias("tuple_text"),
            "reason",
        )
    )
