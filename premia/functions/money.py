"""Premium arithmetic on exact decimals.

Money stays ``decimal(38,9)`` throughout; rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from premia.sources.schemas import MONEY

PROCESSED = "processed"
REFUNDED = "refunded"
FAILED = "failed"
UNKNOWN = "unknown"


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def money(col: Column) -> Column:
    return col.cast(MONEY)


def corrected_amount(amount: Column, status: Column) -> Column:
    """Negative processed amounts are sign errors and become positive."""
    return money(F.when((status == PROCESSED) & (amount < 0), F.abs(amount)).otherwise(amount))


def gross_premium(amount: Column, status: Column) -> Column:
    """|amount| for processed charges, 0 otherwise (NULL amount stays NULL when used)."""
    return money(F.when(status == PROCESSED, F.abs(amount)).otherwise(zero()))


def net_premium(amount: Column, status: Column) -> Column:
    """|amount| if processed, minus the amount if refunded, otherwise 0."""
    return money(
        F.when(status == PROCESSED, F.abs(amount))
        .when(status == REFUNDED, -amount)
        .otherwise(zero())
    )


def round_money(col: Column, places: int = 2) -> Column:
    """Round half away from zero, keeping the money type."""
    return money(F.round(col, places))


def premium_per_day(monthly: Column, days: Column) -> Column:
    """Monthly premium spread over a month of so many days, to 6 places."""
    return money(F.round(monthly / days, 6))


def prorate_daily(monthly: Column, day: Column) -> Column:
    """Monthly premium spread over the days of ``day``'s month."""
    return premium_per_day(monthly, F.dayofmonth(F.last_day(day)))


def premium_over_days(daily: Column, days: Column) -> Column:
    """A daily premium earned on up to 31 days, exactly."""
    # With these types the product keeps all nine decimal places.
    return money(daily.cast("decimal(30, 9)") * days.cast("decimal(2, 0)"))


def difference(a: Column, b: Column) -> Column:
    """a - b with NULL taken as 0, rounded to cents."""
    return round_money(F.coalesce(a, zero()) - F.coalesce(b, zero()))
