"""Synthetic test tables, including deliberately malformed text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, TimestampNTZType

from tallyvault.sources import schemas
from tallyvault.sources.schemas import SCHEMAS

_TEXT_PARSERS = {
    DateType(): date.fromisoformat,
    TimestampNTZType(): datetime.fromisoformat,
}

NUMBER_TEXTS = [
    "7",
    " 12 ",
    "+5",
    "-3",
    "0" * 30 + "9",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    "1.0",
    "1e2",
    "1,000",
    "１２",
    "",
    " ",
    "+",
    "n/a",
    "NULL",
    "5\n",
    "\t5",
    "5 ",
    "- 5",
    None,
]
DATE_TEXTS = [
    "2024-02-29",
    " 2024-03-01 ",
    "9999-12-31",
    "1000-01-01",
    "1582-10-10",
    "0999-12-31",
    "2023-02-29",
    "2024-13-01",
    "2024-2-3",
    "20240203",
    "2024-02",
    "2024-02-03 00:00:00",
    "2024-02-03\n",
    "２０２４-02-03",
    "0000-00-00",
    "",
    None,
]
TYPE_TEXTS = [
    "deposit",
    "purchase",
    "withdrawal",
    "withdrawal ",
    "",
    "𝒜" * 10,
    "x" * 4000,
    None,
]


def to_arrow_table(table: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table with the declared schema, parsing ISO date/time strings."""
    schema = SCHEMAS[table]

    def coerce_value(value, field):
        parse = _TEXT_PARSERS.get(field.dataType)
        return parse(value) if parse and isinstance(value, str) else value

    records = [
        {
            field.name: coerce_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create a DataFrame from tuples using the table's declared schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def write_tables(output_dir: Path, **tables) -> str:
    """Write tables, given as lists of tuples, to a directory of Parquet files for jobs to read."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables from small value sets so ties, duplicates, overlaps and nulls co-occur.

    The dates cover a 28-day February, months with no rows, and a spring-forward daylight saving
    time transition.
    """
    rng = random.Random(seed)
    customers = [1] * 8 + [-4, 0, 2, 3, 5, 6, 7, 8, 9, 2**40, 2**62]
    days = [
        date(2022, 12, 25) + timedelta(n)
        for n in (*range(0, 70, 2), 7, 37, 65, 158, 160, 187)
    ]
    feed_days = days[-12:] + [date(2022, 10, 31), date(2023, 7, 1), date(2023, 9, 2)]
    timestamps = [
        datetime(2023, 3, 12) + timedelta(minutes=50 * n)
        for n in (0, 1, 2, 3, 4, 40, 90)
    ]
    types = (
        ["deposit"] * 6
        + ["purchase", "withdrawal"] * 2
        + ["fee", "Deposit", " purchase", ""]
    )
    amounts = [0, 5, 20, 100, 100, 105, -100, 333, 1000] * 4 + [3_000_000_000]

    def pick(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_transaction(customer_ids, dates):
        return pick(customer_ids), pick(dates), pick(types), pick(amounts)

    def make_placement(customer_ids, dates):
        return (
            pick(customer_ids),
            pick([1, 1, 2, -3, 41]),
            pick([1, 2, 3, -1]),
            pick(dates),
        )

    def make_stay():
        placement = make_placement(customers[:-1] + [77], days)
        ends = [
            (placement[3] or days[0]) + timedelta(n)
            for n in (-3, 0, 0, 1, 1, 3, 5, 13, 45)
        ]
        return *placement, pick(ends * 2 + [date(9999, 12, 31), date(9999, 1, 1)])

    def make_raw_rows(*pools):
        return [
            (
                row_id,
                rng.choice("aab"),
                *[rng.choice(texts[:3] * 9 + texts) for texts in pools],
            )
            for row_id in range(300)
        ]

    partial_rows = [
        (50, days[3], "deposit", None),
        (51, None, "deposit", 9),
        (52, days[0], None, 4),
    ]
    feed_customers = customers + [60, 61, 77]
    return {
        schemas.REGIONS: [
            (1, "North"),
            (1, "North"),
            (1, "north"),
            (2, None),
            (-3, "Île"),
            (None, "Nowhere"),
            (8, "Empty"),
        ],
        schemas.LEDGER: with_duplicates(
            [make_transaction(customers, days) for _ in range(200)] + partial_rows
        ),
        schemas.STAYS: with_duplicates([make_stay() for _ in range(160)]),
        schemas.FEED: with_duplicates(
            [
                (
                    n,
                    rng.choice(timestamps),
                    *make_transaction(feed_customers, feed_days),
                )
                for n in range(150)
            ]
        ),
        schemas.MOVES: with_duplicates(
            [
                (n, rng.choice(timestamps), *make_placement(feed_customers, feed_days))
                for n in range(120)
            ]
        ),
        schemas.ENROLMENTS: with_duplicates(
            [
                (
                    pick(feed_customers[6:]),
                    pick([0, 1, 1, 2, 2, 3, 3]),
                    pick(days + feed_days),
                )
                for _ in range(26)
            ]
        ),
        schemas.STAGED_TRANSACTIONS: make_raw_rows(
            NUMBER_TEXTS, DATE_TEXTS, TYPE_TEXTS, NUMBER_TEXTS
        ),
        schemas.STAGED_STAYS: make_raw_rows(
            *[NUMBER_TEXTS] * 3, DATE_TEXTS, DATE_TEXTS
        ),
        schemas.DUMP_LINES: _make_edge_case_scripts(rng),
    }


def _make_edge_case_scripts(rng: random.Random) -> list[tuple]:
    column_values = {
        "regions": [NUMBER_TEXTS, ["North", "Île-Vauré", " pad ", "Ten chars!", None]],
        "customer_nodes": [NUMBER_TEXTS] * 3 + [DATE_TEXTS] * 2,
        "customer_transactions": [NUMBER_TEXTS, DATE_TEXTS, TYPE_TEXTS, NUMBER_TEXTS],
        "audit_log": [NUMBER_TEXTS] * 2,
    }

    def make_literal(texts):
        text = rng.choice(texts[:3] * 15 + texts)
        literals = [f"'{text}'"] * 40 + [f"'{text}", "null", "'"]
        return "NULL" if text is None else rng.choice(literals)

    def make_tuple(table):
        values = [make_literal(texts) for texts in column_values[table]]
        values = rng.choice(
            [values] * 12 + [values[:-1], values + ["'0'"], values + [""]]
        )
        return "(" + rng.choice([",", ", ", " , "]).join(values) + ")"

    lines = []
    for file_name in ("a.sql", "b.sql"):
        script_lines = [make_tuple("regions")]
        for table in rng.sample([*column_values] * 2, 8):
            script_lines += rng.choice(
                [
                    [f"INSERT INTO {table}", "(a, b)", "VALUES"],
                    [f"INSERT INTO {table} (a) VALUES"],
                ]
            )
            for _ in range(15):
                line = (
                    ",".join(make_tuple(table) for _ in range(rng.choice([1, 1, 2, 5])))
                    + ","
                )
                ignored_lines = ["", f"-- {line}", f" {line}", "insert into x"]
                script_lines.append(rng.choice([line] * 9 + ignored_lines))
        lines += [(file_name, text) for text in script_lines]
    rows = [(700 * index - 5000, *line) for index, line in enumerate(lines)]
    return rng.sample(rows, len(rows))
