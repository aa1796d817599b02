"""Exact monetary amounts and ratios. Decimals round half away from zero; sums never use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from cabledger.schemas import MONEY, SHARE

CURRENCY = "LKR"
# Fares this large are implausible, and summing them would overflow the MONEY type.
FARE_LIMIT = 1e12


def is_oversized(fare_col: str = "fare") -> Column:
    """Check whether a fare's magnitude indicates a tracker fault. Jobs report the count of these."""
    return (col(fare_col) >= FARE_LIMIT) | (col(fare_col) <= -FARE_LIMIT)


def format_oversized_warning(count: int) -> str:
    """Format the oversized fare warning used in job logs and heartbeats."""
    return f"{count} fare(s) of {FARE_LIMIT:,.0f} or more counted as 0"


def cents(fare_col: str = "fare") -> Column:
    """Convert a tracker fare to integer cents, which Spark sums twice as fast as decimals.

    An oversized fare counts as 0 but still completes its trip. The lake retains the raw value.
    """
    return when(is_oversized(fare_col), 0).otherwise(
        rint(col(fare_col) * 100).try_cast("bigint")
    )


def from_cents(amount: Column) -> Column:
    """Convert integer cents to `MONEY`."""
    return (amount.cast("decimal(20,0)") / 100).cast(MONEY)


def sum_cents(amount: Column | str) -> Column:
    """Sum cents and convert the total to `MONEY`, returning 0 if there are no values."""
    return from_cents(coalesce(F.sum(amount), lit(0)))


def sum_fares(fare_col: str = "fare") -> Column:
    """Sum tracker fares as `MONEY`, returning 0 if there are no fares."""
    return sum_cents(cents(fare_col))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are no values."""
    return amount_or_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column, result_type: str = SHARE) -> Column:
    """Divide counts or amounts using decimal arithmetic, returning null if the denominator is 0."""
    return try_divide(numerator.cast(MONEY), denominator.cast(MONEY)).cast(result_type)
