"""Signed amounts, exact rounding and interest rates. Monetary amounts are always integers."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger transaction types. Matching is exact: case, whitespace and accents are significant.
DEPOSIT = "deposit"
CREDIT_TYPES = (DEPOSIT,)
DEBIT_TYPES = ("purchase", "withdrawal")
KNOWN_TYPES = CREDIT_TYPES + DEBIT_TYPES

# A single transaction at or above this amount is treated as a data entry error.
IMPLAUSIBLE_AMOUNT = 1_000_000_000

# Interest terms: 6% a year with an Actual/365 Fixed day count (365 days even in leap years).
ANNUAL_RATE = 0.06
DAYS_PER_YEAR = 365


def signed_by_credit_list(credit_types: Sequence[str] = CREDIT_TYPES) -> Column:
    """Return ``txn_amount`` as is for credit types and negated for all others, including null."""
    amount = F.col("txn_amount")
    return F.when(F.col("txn_type").isin(*credit_types), amount).otherwise(-amount)


def signed_by_debit_list(debit_types: Sequence[str] = DEBIT_TYPES) -> Column:
    """Return ``txn_amount`` negated for debit types and as is for all others, including null."""
    amount = F.col("txn_amount")
    return F.when(F.col("txn_type").isin(*debit_types), -amount).otherwise(amount)


def floor_at_zero(balance: Column) -> Column:
    """Clamp negative balances to 0 to get the storage allocation. Nulls are preserved."""
    return F.when(balance < 0, 0).otherwise(balance)


def to_wide_decimal(amount: Column) -> Column:
    """Cast to ``decimal(38,0)`` for products and sums that could overflow 64 bits."""
    return amount.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(
    numerator: Column, denominator: Column | int, decimals: int
) -> Column:
    """Divide integers, rounding half away from zero. Return null if the denominator is 0.

    Rounding uses the integer remainder, because floating-point error in the quotient can cause
    values at or near a tie to round the wrong way.
    """
    scale = 10**decimals
    divisor = F.nullif(F.lit(denominator).cast("long"), F.lit(0))
    half_units = integer_divide((numerator % divisor) * (2 * scale), divisor)
    scaled_fraction = half_units - integer_divide(half_units, 2)
    return (
        integer_divide(numerator, divisor).cast("double") * scale + scaled_fraction
    ) / scale


def to_fraction(number: float) -> Fraction:
    """Convert a float's decimal representation to a fraction, to 10 places: 0.8 is exactly 4/5."""
    return round(Fraction(str(number)), 10)


def daily_rate(
    annual_rate: float = ANNUAL_RATE, days_per_year: int = DAYS_PER_YEAR
) -> Fraction:
    """Convert an annual interest rate to a daily rate."""
    return to_fraction(annual_rate) / days_per_year


def rounded_interest(balance_days: Column, rate: Fraction) -> Column:
    """Compute simple interest on a sum of daily balances, scaled once and rounded to 2 places."""
    return rounded_ratio(
        to_wide_decimal(balance_days) * rate.numerator, rate.denominator, 2
    )


def signed_log(amount: Column) -> Column:
    """Apply a log transform that preserves the sign and ordering of amounts."""
    return F.signum(amount) * F.log1p(F.abs(amount.cast("double")))
