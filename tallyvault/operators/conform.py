"""Validate string columns against a declared schema by column name, and cast them to its types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from tallyvault.functions.text import is_integer, to_date, to_integer
from tallyvault.sources.schemas import MAX_LENGTHS


def _parse_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        return to_integer(raw_value, field.dataType)
    if isinstance(field.dataType, DateType):
        return to_date(raw_value)
    if field.name in MAX_LENGTHS:
        return F.when(F.length(raw_value) <= MAX_LENGTHS[field.name], raw_value)
    return raw_value


def _get_field_error(field: StructField) -> Column:
    """Return the reason a field failed to parse into ``typed``, or null if it is valid or null."""
    raw_value = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        reason = F.when(is_integer(raw_value), "out_of_range").otherwise("not_integer")
    elif isinstance(field.dataType, DateType):
        reason = F.lit("not_date")
    else:
        reason = F.lit("too_long")
    return F.when(raw_value.isNotNull() & F.col("typed")[field.name].isNull(), reason)


def _with_typed_struct(df: DataFrame, schema: StructType) -> DataFrame:
    parsed_cols = [_parse_field(field).alias(field.name) for field in schema]
    return df.withColumn("typed", F.struct(*parsed_cols))


def validate_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``typed`` struct and a ``reason`` listing all invalid fields (null in valid rows)."""
    errors = [
        F.concat(F.lit(f"{field.name}: "), _get_field_error(field)) for field in schema
    ]
    reason = F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    return _with_typed_struct(df, schema).withColumn("reason", reason)


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows that pass validation, cast to the schema."""
    return validate_rows(df, schema).filter(F.col("reason").isNull()).select("typed.*")


def get_rejected_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows that ``conform_types`` rejects, with their raw values and ``reason``."""
    return validate_rows(df, schema).filter(F.col("reason").isNotNull()).drop("typed")


def get_field_errors(
    df: DataFrame, schema: StructType, id_cols: Sequence[str]
) -> DataFrame:
    """Return a row per invalid field: ``id_cols``, ``column_name``, ``raw_value``, ``reason``."""
    field_results = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("raw_value"),
            _get_field_error(field).alias("reason"),
        )
        for field in schema
    ]
    return (
        _with_typed_struct(df, schema)
        .select(*id_cols, F.inline(F.array(*field_results)))
        .filter(F.col("reason").isNotNull())
    )
