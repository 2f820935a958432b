"""Jobs that validate input data and load it into stored tables.

Loads are incremental: a rerun with the same ``out_dir`` ingests only new data. That directory can
also be used as the ``data_dir`` of other jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.loading import batches, month_balances, scripts, stay_history
from tallyvault.operators import audits, conform
from tallyvault.plans import sql
from tallyvault.sources.schemas import (
    DUMP_LINES,
    FEED,
    LEDGER,
    MOVES,
    SCHEMAS,
    STAGED_STAYS,
    STAGED_TRANSACTIONS,
    STAYS,
)
from tallyvault.sources.store import Store
from tallyvault.sources.tables import read_ledger, read_regions, read_stays, read_table

# SQL expressions that cast each core column from its raw string; invalid values become null.
_DIGITS = "regexp_full_match({0}, ' *[+-]?[0-9]+ *')"
_BIGINT = f"if({_DIGITS}, try_cast({{0}} AS BIGINT), NULL)"
_INT = f"if({_DIGITS}, try_cast({{0}} AS INT), NULL)"
_DATE = (
    "if(length(trim({0}, ' ')) = 10 AND trim({0}, ' ') >= '1000' "
    "AND try_cast({0} AS DATE)::VARCHAR = trim({0}, ' '), try_cast({0} AS DATE), NULL)"
)
_TYPED = {
    name: template.format(name)
    for name, template in {
        "region_id": _INT,
        "region_name": "if(length({0}) <= 9, {0}, NULL)",
        "customer_id": _BIGINT,
        "node_id": _INT,
        "start_date": _DATE,
        "end_date": _DATE,
        "txn_date": _DATE,
        "txn_type": "if(length({0}) <= 10, {0}, NULL)",
        "txn_amount": _BIGINT,
    }.items()
}


def _build_validity_predicate(columns) -> str:
    return " AND ".join(
        f"({name} IS NULL OR {_TYPED[name]} IS NOT NULL)" for name in columns
    )


def _build_valid_rows_sql(staging_table: str, target_table: str) -> str:
    columns = SCHEMAS[target_table].names
    select_list = ", ".join(f"{_TYPED[name]} AS {name}" for name in columns)
    return f"SELECT {select_list} FROM (SELECT * FROM {staging_table} WHERE {_build_validity_predicate(columns)})"


def conformed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by casting valid staged transactions to the ledger schema."""
    return conform.conform_types(
        read_table(spark, data_dir, STAGED_TRANSACTIONS), SCHEMAS[LEDGER]
    )


CONFORMED_TRANSACTIONS_SQL = _build_valid_rows_sql(STAGED_TRANSACTIONS, LEDGER)


def conform_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged field that fails validation, with its raw value and failure reason."""

    def get_table_errors(staging_table: str, target_table: str) -> DataFrame:
        df = read_table(spark, data_dir, staging_table).withColumn(
            "table_name", F.lit(staging_table)
        )
        return conform.get_field_errors(
            df, SCHEMAS[target_table], ["table_name", "row_id", "batch_name"]
        )

    return get_table_errors(STAGED_TRANSACTIONS, LEDGER).unionByName(
        get_table_errors(STAGED_STAYS, STAYS)
    )


CONFORM_ERRORS_SQL = "UNION ALL".join(
    f"""
SELECT '{staging_table}' AS table_name, row_id, batch_name, '{name}' AS column_name, {name} AS raw_value,
    CASE WHEN column_name = 'txn_type' THEN 'too_long'
        WHEN column_name LIKE '%date' THEN 'not_date'
        WHEN {_DIGITS.format(name)} THEN 'out_of_range' ELSE 'not_integer' END AS reason
FROM {staging_table} WHERE NOT {_build_validity_predicate([name])}
"""
    for staging_table, target_table in (
        (STAGED_TRANSACTIONS, LEDGER),
        (STAGED_STAYS, STAYS),
    )
    for name in SCHEMAS[target_table].names
)


def load_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid staged transactions to a stored copy of the ledger; quarantine invalid rows."""
    store = Store(spark, out_dir)
    staged_df = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    batches.append_batches(store, LEDGER, staged_df, read_ledger(spark, data_dir))
    return store.read(LEDGER)


LOAD_TRANSACTIONS_SQL = (
    f"FROM customer_transactions UNION ALL {CONFORMED_TRANSACTIONS_SQL}"
)


def load_customer_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid staged stays to a stored copy of the stay history; quarantine invalid rows."""
    store = Store(spark, out_dir)
    staged_df = read_table(spark, data_dir, STAGED_STAYS)
    batches.append_batches(store, STAYS, staged_df, read_stays(spark, data_dir))
    return store.read(STAYS)


LOAD_CUSTOMER_NODES_SQL = (
    f"FROM customer_nodes UNION ALL {_build_valid_rows_sql(STAGED_STAYS, STAYS)}"
)


def append_feed_to_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the transaction feed and bulk-append it to a stored copy of the ledger."""
    store = Store(spark, out_dir)
    batches.append_feed(
        store, read_table(spark, data_dir, FEED), read_ledger(spark, data_dir)
    )
    return store.read(LEDGER)


APPEND_FEED_TO_LEDGER_SQL = """
FROM customer_transactions
UNION ALL SELECT * EXCLUDE (txn_id, posted_at) FROM (SELECT DISTINCT * FROM transaction_feed)
"""


def load_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the three typed tables from SQL dump scripts and return each tuple's load status."""
    store = Store(spark, out_dir)
    scripts.load_scripts(store, read_table(spark, data_dir, DUMP_LINES))
    return store.read(scripts.TUPLES).drop("dump_name", "tuple_text", "reason")


LOAD_DUMP_SQL = rf"""
WITH lines AS (
    SELECT *, nullif(last_value(
        if(starts_with(line_text, 'INSERT INTO '),
            regexp_extract(line_text, '^INSERT INTO +([^\s(]*)', 1), NULL) IGNORE NULLS
    ) OVER (PARTITION BY dump_name ORDER BY line_id), '') AS table_name,
        regexp_extract_all(line_text, '\(([^()]*)\)', 1) AS found
    FROM dump_lines QUALIFY starts_with(line_text, '(''') OR starts_with(line_text, '(NULL')),
tuples AS (
    SELECT line_id, tuple_no, table_name,
        [trim(cell, ' ') FOR cell IN string_split(body, ',')] AS cells,
        [if(cell = 'NULL', NULL, cell[2:-2]) FOR cell IN cells] AS texts
    FROM (
        SELECT *, unnest(found) AS body, generate_subscripts(found, 1)::INT AS tuple_no
        FROM lines)),
named AS (
    SELECT *, if(table_name = 'regions', texts, NULL) AS region,
        if(table_name = 'customer_nodes', texts, NULL) AS stay,
        if(table_name = 'customer_transactions', texts, NULL) AS txn,
        coalesce(region[1], stay[2]) AS region_id, region[2] AS region_name,
        coalesce(stay[1], txn[1]) AS customer_id, stay[3] AS node_id, stay[4] AS start_date,
        stay[5] AS end_date, txn[2] AS txn_date, txn[3] AS txn_type, txn[4] AS txn_amount
    FROM tuples),
judged AS (
    SELECT *, coalesce(len(region) = 2, len(stay) = 5, len(txn) = 4, false)
        AND list_bool_and([cell = 'NULL' OR cell LIKE '''%''' FOR cell IN cells])
        AND {_build_validity_predicate(_TYPED)} AS loaded
    FROM named)
SELECT line_id, tuple_no, table_name, loaded,
    {", ".join(f"if(loaded, {cast_expr}, NULL) AS {name}" for name, cast_expr in _TYPED.items())}
FROM judged
"""


def merge_node_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge node moves into a stored copy of the stay history: close open stays, insert new ones."""
    store = Store(spark, out_dir)
    stay_history.merge_moves(
        store, read_table(spark, data_dir, MOVES), read_stays(spark, data_dir)
    )
    return store.read(STAYS)


MERGE_NODE_MOVES_SQL = f"""
WITH winners AS (
    SELECT * FROM node_moves move
    WHERE {sql.IS_COMPLETE_PLACEMENT} AND NOT EXISTS (
        SELECT 1 FROM customer_nodes stay
        WHERE stay.customer_id = move.customer_id AND stay.start_date >= move.start_date)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY issued_at DESC, move_id DESC) = 1),
firsts AS (SELECT customer_id, min(start_date) AS first_move FROM winners GROUP BY ALL)
SELECT customer_id, region_id, node_id, start_date,
    if({sql.IS_OPEN_STAY} AND first_move IS NOT NULL, first_move - 1, end_date) AS end_date
FROM customer_nodes LEFT JOIN firsts USING (customer_id)
UNION ALL
SELECT customer_id, region_id, node_id, start_date, coalesce(
    lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1, DATE '9999-12-31')
FROM winners
"""


def refresh_month_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Write the ledger's month-end balances, then incrementally upsert changes from the feed."""
    store = Store(spark, out_dir)
    month_balances.initialize_balances(store, read_ledger(spark, data_dir))
    feed_df = read_table(spark, data_dir, FEED)
    for increment_df in month_balances.split_by_posting_time(feed_df, increments):
        month_balances.apply_increment(store, increment_df)
    return month_balances.read_month_balances(store)


REFRESH_MONTH_BALANCES_SQL = f"""
WITH {sql.POSTINGS}, {sql.FEED_POSTINGS},
everything AS (FROM postings UNION ALL BY NAME FROM feed),
at_first AS (
    SELECT customer_id, txn_month, sum(net) AS ledger_balance
    FROM {sql.build_month_spine("postings")} JOIN postings ON txn_date <= last_day(month) GROUP BY ALL),
at_last AS (
    SELECT customer_id, txn_month, sum(net)::BIGINT AS closing_balance
    FROM {sql.build_month_spine("everything")} JOIN everything ON txn_date <= last_day(month) GROUP BY ALL)
SELECT customer_id, txn_month, closing_balance,
    CASE WHEN ledger_balance IS NULL THEN 'inserted'
        WHEN ledger_balance = closing_balance THEN 'unchanged' ELSE 'updated' END AS row_state
FROM at_last LEFT JOIN at_first USING (customer_id, txn_month)
"""


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows that are incomplete, anomalous, duplicated or have no matching stay."""
    return audits.ledger_audit(
        read_ledger(spark, data_dir), read_stays(spark, data_dir)
    )


LEDGER_AUDIT_SQL = """
WITH first_stays AS (
    SELECT customer_id, min(start_date) AS first_stay, true AS found
    FROM customer_nodes GROUP BY customer_id),
tallies AS (
    SELECT count(*) AS all_rows,
        count(*) - count(customer_id) AS null_customer,
        count(*) - count(txn_date) AS null_date,
        count(*) - count(txn_type) AS null_type,
        count(*) - count(txn_amount) AS null_amount,
        count(*) FILTER (txn_amount = 0) AS zero_amount,
        count(*) FILTER (txn_amount < 0) AS negative_amount,
        count(*) FILTER (txn_type NOT IN ('deposit', 'purchase', 'withdrawal')) AS unknown_type,
        count(*) - count(DISTINCT (customer_id, txn_date, txn_type, txn_amount)) AS repeated,
        count(customer_id) FILTER (found IS NULL) AS no_stays,
        count(*) FILTER (txn_date < first_stay) AS before_first_stay
    FROM customer_transactions LEFT JOIN first_stays USING (customer_id))
SELECT * FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME check_name VALUE row_count)
"""


def stay_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stays have null fields, reversed dates, duplicates, overlaps or gaps."""
    return audits.stay_history_audit(
        read_stays(spark, data_dir), read_regions(spark, data_dir)
    )


STAY_HISTORY_AUDIT_SQL = f"""
WITH paused AS (
    SELECT customer_id, start_date - max({sql.END_OR_OPEN}) OVER (
        PARTITION BY customer_id ORDER BY start_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause
    FROM (
        SELECT DISTINCT * FROM customer_nodes
        WHERE {sql.IS_COMPLETE_PLACEMENT} AND {sql.END_OR_OPEN} >= start_date)),
findings AS (
    SELECT customer_id, 'null_field' AS finding FROM customer_nodes WHERE NOT ({sql.IS_COMPLETE_PLACEMENT})
    UNION ALL SELECT customer_id, 'reversed' FROM customer_nodes WHERE end_date < start_date
    UNION ALL SELECT customer_id, 'unknown_region'
        FROM customer_nodes ANTI JOIN regions USING (region_id) WHERE region_id IS NOT NULL
    UNION ALL SELECT customer_id, 'repeated' FROM customer_nodes QUALIFY row_number() OVER (
        PARTITION BY customer_id, region_id, node_id, start_date, end_date) > 1
    UNION ALL SELECT customer_id, 'overlap' FROM paused WHERE pause <= 0
    UNION ALL SELECT customer_id, 'gap' FROM paused WHERE pause > 1)
SELECT customer_id, finding, count(*) AS stay_count FROM findings GROUP BY ALL
"""
