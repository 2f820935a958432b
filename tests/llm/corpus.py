"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "doc",
        "row",
        "pos",
        "word",
        "words",
        "lines",
        "runs",
        "spans",
        "kept",
        "start",
        "count",
    ),
    *(
        "fingerprint",
        "identity",
        "tokens",
        "hits",
        "document",
        "message",
        "node",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def create_df(
    spark: SparkSession, rows, schema_ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its own name as the value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def preserves_clashing_columns(rows) -> bool:
    """Return whether collected rows retain the values added by ``with_clashing_columns``."""
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def make_edge_case_documents(long_words: int = 30_000) -> list[tuple]:
    """Return rows with null, empty and long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (9004, generate_text(9004, long_words)),
        (None, generate_text(9005, 70)),
        (None, None),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9006, 70)),
        (9007, generate_text(9007, 70)),
        (9007, generate_text(9008, 70)),
        (-(2**63), "𝒳 İ\u00a0K ß"),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
