"""Scalar Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schema import MONEY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(date: ColumnOrName) -> Column:
    """Year and month of a date as text, such as ``2025-07``."""
    return F.date_format(_col(date), "yyyy-MM")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end`` (end minus start)."""
    return F.datediff(_col(end), _col(start))


def as_of_date(value: dt.date | str | None = None) -> Column:
    """The reporting date: today's date when ``value`` is None, else the pinned date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """First and last name joined by one space; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def line_revenue(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price_at_order"
) -> Column:
    """Exact line revenue: int quantity times decimal(10,2) price gives decimal(21,2)."""
    return _col(quantity) * _col(price)


def clip_text(text: ColumnOrName, max_len: int) -> Column:
    """Cut text to its first ``max_len`` characters (code points); nulls stay null."""
    return F.substring(_col(text), 1, max_len)


def snap_price(amount: ColumnOrName) -> Column:
    """Whole-currency part plus 0.99 (15.70 becomes 15.99); null for a negative or null amount."""
    c = _col(amount)
    snapped = (F.floor(c) + F.lit(Decimal("0.99"))).cast(MONEY)
    return F.when(c >= 0, snapped)


def price_snapshot(price: ColumnOrName, factor: Decimal | str = Decimal("0.97")) -> Column:
    """Price times ``factor`` computed exactly, rounded half up to the cent."""
    factor = Decimal(str(factor))
    return F.round(_col(price) * F.lit(factor), 2).cast(MONEY)


def format_money(amount: ColumnOrName, grouped: bool = True) -> Column:
    """Money as report text.

    ``grouped`` gives ``$1,234,567.80`` (``-$12.50`` when negative); otherwise the
    plain decimal text with two places, ``1234567.80``. Null stays null.
    """
    c = _col(amount)
    if not grouped:
        return c.cast("decimal(38,2)").cast("string")
    return F.when(c < 0, F.concat(F.lit("-$"), F.format_number(-c, 2))).otherwise(
        F.concat(F.lit("$"), F.format_number(c, 2))
    )


def div_half_up(num: ColumnOrName, den: ColumnOrName, scale: int = 2,
                result: str = "decimal(31,2)") -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Computed in integers (``num`` may carry at most ``scale`` decimals), so no
    intermediate rounding can move a value across a half: e.g. a mean of cents
    or a percentage. Null when either side is null or ``den`` is 0.
    """
    n, d = _col(num), _col(den)
    units = (F.abs(n) * F.lit(10**scale)).cast("decimal(38,0)")
    d = F.abs(d).cast("decimal(38,0)")
    q = F.call_function("div", units * 2 + d, d * 2).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q) / F.lit(10**scale)
    return F.when(d != 0, signed.cast(result))
