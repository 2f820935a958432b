"""SQL fragments shared by the reference queries defined alongside the jobs.

The queries favor clarity over performance: they materialize every customer and day even where the
job avoids doing so. This makes them an independent check on the job's output.
"""


def round_quotient(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build SQL for a quotient of two integers, with exact half-away-from-zero rounding."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)"
    scale = 10**decimal_places
    scaled_quotient = f"(2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})"
    return f"((sign({dividend}) * ({scaled_quotient}))::DOUBLE / {scale})"


def clamp_to_zero(balance_expr: str) -> str:
    """Build SQL that clamps a negative balance to 0 and preserves nulls."""
    return f"if({balance_expr} < 0, 0, {balance_expr})"


MONTH = "strftime(txn_date, '%Y-%m')"
CREDIT_SIGNED = "if(txn_type = 'deposit', txn_amount, -txn_amount)"
DEBIT_SIGNED = "if(txn_type IN ('purchase', 'withdrawal'), -txn_amount, txn_amount)"
IS_COMPLETE_TRANSACTION = (
    "customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL"
)
IS_COMPLETE_PLACEMENT = """customer_id IS NOT NULL AND region_id IS NOT NULL AND node_id IS NOT NULL
    AND start_date IS NOT NULL"""
IS_OPEN_STAY = "(end_date IS NULL OR year(end_date) = 9999)"
END_OR_OPEN = "coalesce(end_date, DATE '9999-12-31')"
NAMED_REGIONS = "(SELECT DISTINCT region_id, region_name FROM regions)"

CLOSED_STAYS = f"""
closed AS (
    SELECT *, (end_date - start_date)::INT AS days,
        percent_rank() OVER (
            PARTITION BY region_id ORDER BY end_date - start_date NULLS FIRST) AS place
    FROM customer_nodes WHERE NOT {IS_OPEN_STAY})"""

ARRIVALS = f"""
arrivals AS (
    SELECT *, lag(region_id) OVER by_start AS from_region, lag(node_id) OVER by_start AS from_node
    FROM (
        SELECT customer_id, start_date, region_id, node_id FROM customer_nodes WHERE {IS_COMPLETE_PLACEMENT}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, start_date ORDER BY region_id DESC, node_id DESC) = 1)
    WINDOW by_start AS (PARTITION BY customer_id ORDER BY start_date))"""

LATEST_REGIONS = """
homes AS (
    SELECT customer_id, first(region_id ORDER BY start_date DESC, region_id DESC) AS region_id
    FROM customer_nodes WHERE region_id IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL)"""

ACTIVE_MONTHS = f"""
active_months AS (
    SELECT *, lag(closing) OVER by_month AS previous_closing,
        if(row_number() OVER by_month = 1, net, lag(net) OVER by_month) AS previous_net
    FROM (
        SELECT customer_id, {MONTH} AS txn_month, sum(DISTINCT {CREDIT_SIGNED})::BIGINT AS net,
            (sum(net) OVER (PARTITION BY customer_id ORDER BY txn_month NULLS FIRST))::BIGINT
                AS closing
        FROM customer_transactions GROUP BY customer_id, txn_month)
    WINDOW by_month AS (PARTITION BY customer_id ORDER BY txn_month NULLS FIRST))"""

RUNNING = f"""
running AS (
    SELECT customer_id, txn_date, {DEBIT_SIGNED} AS signed_amount,
        (sum(signed_amount) OVER (PARTITION BY customer_id ORDER BY txn_date NULLS FIRST))::BIGINT
            AS running_total
    FROM customer_transactions)"""

POSTINGS = f"""
postings AS (SELECT *, {CREDIT_SIGNED} AS net FROM customer_transactions WHERE {IS_COMPLETE_TRANSACTION})"""

FEED_POSTINGS = f"""
feed AS (SELECT DISTINCT *, {CREDIT_SIGNED} AS net FROM transaction_feed WHERE {IS_COMPLETE_TRANSACTION})"""

LAST_MONTH_END = "(SELECT last_day(max(txn_date)) FROM postings)"


def build_daily_balance_ctes(end_date: str) -> str:
    """Build the ``postings`` CTE and a ``daily`` CTE of customer balances through ``end_date``."""
    return f"""{POSTINGS},
daily AS (
    SELECT customer_id, day, strftime(day, '%Y-%m') AS txn_month,
        (sum(net) OVER (PARTITION BY customer_id ORDER BY day))::BIGINT AS balance,
        greatest(balance, 0) AS storage
    FROM (
        SELECT customer_id,
            unnest(generate_series(min(txn_date), {end_date}, INTERVAL 1 DAY))::DATE AS day
        FROM postings GROUP BY customer_id)
    LEFT JOIN (SELECT customer_id, txn_date AS day, sum(net) AS net FROM postings GROUP BY ALL)
        USING (customer_id, day))"""


DAILY_BALANCES = build_daily_balance_ctes(LAST_MONTH_END)

MONTH_ENDS = f"""{DAILY_BALANCES},
month_ends AS (SELECT * FROM daily WHERE day = last_day(day))"""

LOOKBACK_METRICS = f"""{DAILY_BALANCES},
looking_back AS (
    SELECT *, lag(storage, 1, 0) OVER by_day AS previous_storage,
        coalesce(sum(balance) OVER (by_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)
            AS window_sum
    FROM daily WINDOW by_day AS (PARTITION BY customer_id ORDER BY day))"""

MONTHLY_ALLOCATIONS = f"""{LOOKBACK_METRICS},
grants AS (
    SELECT customer_id, txn_month, previous_storage AS closing_grant,
        greatest(window_sum, 0) AS window_grant
    FROM looking_back QUALIFY day = min(day) OVER (PARTITION BY customer_id, txn_month))"""


def build_active_stays_sql(relation: str) -> str:
    """Build SQL for the active stay of each distinct ``customer_id`` and ``day`` in a relation."""
    return f"""(
    SELECT customer_id, day, region_id, node_id, start_date
    FROM (SELECT DISTINCT customer_id, day FROM {relation})
    JOIN (SELECT * FROM customer_nodes WHERE {IS_COMPLETE_PLACEMENT}) USING (customer_id)
    WHERE day BETWEEN start_date AND {END_OR_OPEN}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, day
        ORDER BY start_date DESC, region_id DESC, node_id DESC) = 1)"""


def build_month_spine(relation: str) -> str:
    """Build SQL listing each calendar ``month`` and ``txn_month`` in a relation's date range."""
    return f"""(
    SELECT month::DATE AS month, strftime(month, '%Y-%m') AS txn_month
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH)) AS month
        FROM {relation}))"""
