"""Pure Python reference implementation of daily account balances, used to verify Spark results."""

from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, timedelta


def compute_daily_net_flows(
    rows, as_of: date | None = None
) -> dict[int, dict[date, int]]:
    """Return each customer's daily net flow from their first transaction through ``as_of``."""
    net_flows = defaultdict(Counter)
    for customer, day, txn_type, amount in rows:
        if None not in (customer, day, amount) and day <= (as_of or date.max):
            net_flows[customer][day] += amount if txn_type == "deposit" else -amount
    if net_flows and as_of is None:
        latest_day = max(max(net_by_day) for net_by_day in net_flows.values())
        as_of = latest_day.replace(day=monthrange(latest_day.year, latest_day.month)[1])
    return {
        customer: {day: net_by_day[day] for day in date_range(min(net_by_day), as_of)}
        for customer, net_by_day in net_flows.items()
    }


def compute_daily_balances(rows, as_of: date | None = None) -> dict[int, Counter]:
    """Return each customer's daily balance, which is 0 before their first transaction."""
    balances = {}
    for customer, net_by_day in compute_daily_net_flows(rows, as_of).items():
        balances[customer] = balance_by_day = Counter()
        for day, net in net_by_day.items():
            balance_by_day[day] = balance_by_day[day - timedelta(1)] + net
    return balances


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def window_sum(balances: Counter, day: date, window_days: int) -> int:
    """Sum the balances over the ``window_days`` days before ``day``."""
    return sum(
        balances[day - timedelta(offset)] for offset in range(1, window_days + 1)
    )
