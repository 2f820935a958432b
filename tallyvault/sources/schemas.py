"""Table schemas. No table has a primary key; all columns of the three core tables are nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REGIONS = "regions"
STAYS = "customer_nodes"
LEDGER = "customer_transactions"
DUMP_LINES = "dump_lines"
STAGED_TRANSACTIONS = "staged_transactions"
STAGED_STAYS = "staged_nodes"
FEED = "transaction_feed"
MOVES = "node_moves"
ENROLMENTS = "experiment_groups"

CORE_TABLES = (REGIONS, STAYS, LEDGER)

# Maximum length, in characters, of each loaded string column.
MAX_LENGTHS = {"region_name": 9, "txn_type": 10}

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_DATE, _MOMENT = DateType(), TimestampNTZType()

_TRANSACTION_COLUMNS = {
    "customer_id": _LONG,
    "txn_date": _DATE,
    "txn_type": _TEXT,
    "txn_amount": _LONG,
}
_PLACEMENT_COLUMNS = {
    "customer_id": _LONG,
    "region_id": _INT,
    "node_id": _INT,
    "start_date": _DATE,
}
_STAY_COLUMNS = _PLACEMENT_COLUMNS | {"end_date": _DATE}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_staging_schema(columns: dict[str, DataType]) -> StructType:
    return _build_schema(
        row_id=_LONG, batch_name=_TEXT, **dict.fromkeys(columns, _TEXT)
    )


SCHEMAS = {
    REGIONS: _build_schema(region_id=_INT, region_name=_TEXT),
    STAYS: _build_schema(**_STAY_COLUMNS),
    LEDGER: _build_schema(**_TRANSACTION_COLUMNS),
    DUMP_LINES: _build_schema(line_id=_LONG, dump_name=_TEXT, line_text=_TEXT),
    STAGED_TRANSACTIONS: _build_staging_schema(_TRANSACTION_COLUMNS),
    STAGED_STAYS: _build_staging_schema(_STAY_COLUMNS),
    FEED: _build_schema(txn_id=_LONG, posted_at=_MOMENT, **_TRANSACTION_COLUMNS),
    MOVES: _build_schema(move_id=_LONG, issued_at=_MOMENT, **_PLACEMENT_COLUMNS),
    ENROLMENTS: _build_schema(customer_id=_LONG, option_no=_INT, assigned_on=_DATE),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


class SourceChangedError(ValueError):
    """Raised when a source table no longer contains the rows a job has already ingested."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
