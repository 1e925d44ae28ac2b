"""Shared column expressions: exact money arithmetic, rounding and keys.

Money never goes through floating point. A line's discount is stored as a
double, so it is first read as a 4-place decimal; the product
quantity * unit_price is widened before the discount is applied so that
Spark keeps all 12 decimal places instead of cutting the result to 6. Sums of
exact values do not depend on partitioning, so every job gives the same answer
on one core or a thousand executors, and rounding happens once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type of quantity * unit_price, and of a discounted line amount.
GROSS_TYPE = "decimal(27,8)"
DISCOUNT_TYPE = "decimal(9,4)"
NET_TYPE = "decimal(38,12)"
NET_SCALE = 12



def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def discount_fraction(discount: Column | str) -> Column:
    """The stored double discount as an exact 4-place decimal."""
    return _c(discount).cast(DISCOUNT_TYPE)


def gross_amount(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    """quantity * price, exact; NULL when the price is NULL."""
    return (_c(quantity) * _c(price)).cast(GROSS_TYPE)


def net_amount(
    quantity: Column | str = "quantity",
    price: Column | str = "unit_price",
    discount: Column | str = "discount",
) -> Column:
    """quantity * price * (1 - discount), exact to 12 places; NULL if the price is NULL."""
    return (gross_amount(quantity, price) * (F.lit(Decimal("1")) - discount_fraction(discount))).cast(NET_TYPE)


def net_unit_price(price: Column | str = "unit_price", discount: Column | str = "discount") -> Column:
    """price * (1 - discount), exact."""
    return (_c(price) * (F.lit(Decimal("1")) - discount_fraction(discount))).cast("decimal(38,8)")


def whole_units(amount: Column) -> Column:
    """Round half to even to whole units, as bigint."""
    return F.bround(amount, 0).cast("bigint")


def half_even(amount: Column, places: int) -> Column:
    """Round half to even to a number of places, as decimal(38, places)."""
    return F.bround(amount, places).cast(f"decimal(38,{places})")


def half_up(amount: Column, places: int) -> Column:
    """Round half away from zero to a number of places, as decimal(38, places)."""
    return F.round(amount, places).cast(f"decimal(38,{places})")


def _unscaled(value: Column, scale: int) -> Column:
    """A decimal with at most `scale` places as the integer value * 10^scale."""
    return (value * F.lit(10**scale)).cast("decimal(38,0)")


def _quotient_and_remainder(a: Column, b: Column) -> tuple[Column, Column]:
    """Integer quotient and remainder of non-negative decimal(38,0) values, exactly.

    The remainder of two decimals is exact, and a - r is a multiple of b, so
    the division that follows has an exact integer result.
    """
    r = a % b
    return ((a - r) / b).cast("decimal(38,0)"), r


def ratio_half_even(num: Column, den: Column, places: int = 1, factor: int = 100, scale: int = NET_SCALE) -> Column:
    """factor * num / den rounded half to even, computed exactly, as double.

    num and den are decimals with at most `scale` places. NULL when den is 0
    or NULL. Integer arithmetic on the unscaled values avoids the few decimal
    places Spark keeps when dividing wide decimals, so ties round correctly.
    """
    a = _unscaled(num, scale) * F.lit(factor * 10**places)
    b = _unscaled(den, scale)
    sign = F.signum(a) * F.signum(b)
    q, r = _quotient_and_remainder(F.abs(a).cast("decimal(38,0)"), F.abs(b).cast("decimal(38,0)"))
    r2, b_abs = r * 2, F.abs(b)
    rounded = F.when((r2 > b_abs) | ((r2 == b_abs) & (q % 2 == 1)), q + 1).otherwise(q)
    return F.when(b.isNull() | (b == 0) | a.isNull(), F.lit(None).cast("double")).otherwise(
        (sign * rounded).cast("double") / F.lit(float(10**places))
    )


def mean_half_up(total: Column, count: Column, places: int, scale: int = 0) -> Column:
    """total / count rounded half away from zero, computed exactly, as double.

    total is an integer or a decimal with at most `scale` places. NULL when
    count is 0 or NULL.
    """
    s = _unscaled(total, scale)
    n = count.cast("decimal(38,0)")
    # floor((2|s| * 10^places + n * 10^scale) / (2n * 10^scale)) rounds |s| / n half up.
    a = (F.abs(s) * F.lit(2 * 10**places) + n * F.lit(10**scale)).cast("decimal(38,0)")
    b = (n * F.lit(2 * 10**scale)).cast("decimal(38,0)")
    q, _ = _quotient_and_remainder(a, b)
    return F.when(n.isNull() | (n == 0) | s.isNull(), F.lit(None).cast("double")).otherwise(
        (F.signum(s) * q).cast("double") / F.lit(float(10**places))
    )


def display_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def day_span(end: Column | str, start: Column | str) -> Column:
    """Calendar days from start to end, time of day ignored; may be negative."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def day_month_year(day: Column | str) -> Column:
    """A date written day-month-year ('31-01-2025'), as the report's title shows its run date."""
    return F.date_format(_c(day), "dd-MM-yyyy")
