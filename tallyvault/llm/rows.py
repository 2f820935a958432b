"""Helpers shared by all text operators to key documents and add result columns to input rows.

* A document is identified by its integer ``doc_id`` and its text. Rows that match on both get the
  same result, and rows that share only the id are different documents. Null ids sort first.
* Null text is treated as an empty string.
* Other columns pass through regardless of name, unless overwritten by a result column with the
  same name.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY_DDL = "doc struct<doc_id: bigint, digest: bigint>"

# Matches a token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def doc_key() -> Column:
    """Build the document key ``doc``. It is a struct, so joins match even when the id is null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    ).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and ``text``."""
    return docs.select(doc_key(), text_or_empty().alias("text"))


def pack_rows(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(F.struct("*").alias("row"), *working_columns)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed input columns and append the result columns."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in names],
        *[value.alias(name) for name, value in results.items()],
    )


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Build a config table as a query plan literal, so reading it needs no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(list(records))), f"array<struct<{schema_ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
