"""Deposit, cash-flow and loan formulas as column expressions.

Each returns a ``(value, reason)`` pair: the reason names the first failed
check in a fixed order and the value is NULL whenever a reason is set, so a
bad row never aborts a whole book.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(value: Column, reason: Column) -> tuple[Column, Column]:
    return F.when(reason.isNull(), value), reason


def simple_interest(principal, rate_pct, years) -> tuple[Column, Column]:
    """Interest only: principal * rate (in percent) * years / 100."""
    p, r, y = _col(principal), _col(rate_pct), _col(years)
    reason = (F.when(p.isNull() | r.isNull() | y.isNull(), F.lit("MISSING"))
               .when((p < 0) | (r < 0) | (y < 0), F.lit("NEGATIVE_ARGUMENT")))
    return _guarded(p * r * y / 100.0, reason)


def compound_value(principal, rate_pct, times_per_year, years) -> tuple[Column, Column]:
    """Maturity value with principal: P * (1 + r/m)^(m * years), r = rate_pct / 100."""
    p, r, m, y = _col(principal), _col(rate_pct), _col(times_per_year), _col(years)
    reason = (F.when(p.isNull() | r.isNull() | y.isNull(), F.lit("MISSING"))
               .when(m.isNull() | (m <= 0), F.lit("BAD_FREQUENCY"))
               .when((p < 0) | (r < 0) | (y < 0), F.lit("NEGATIVE_ARGUMENT")))
    md = m.cast("double")
    value = p * F.pow(F.lit(1.0) + (r / 100.0) / md, md * y)
    return _guarded(value, reason)


def present_value(amount, rate, periods) -> tuple[Column, Column]:
    """amount / (1 + rate)^periods."""
    a, r, n = _col(amount), _col(rate), _col(periods)
    growth = F.pow(F.lit(1.0) + r, n.cast("double"))
    reason = (F.when(a.isNull() | r.isNull(), F.lit("MISSING"))
               .when(n.isNull() | (n < 0), F.lit("BAD_PERIODS"))
               .when(growth == 0, F.lit("DIVISION_BY_ZERO")))
    return _guarded(F.try_divide(a, growth), reason)


def future_value(amount, rate, periods) -> tuple[Column, Column]:
    """amount * (1 + rate)^periods."""
    a, r, n = _col(amount), _col(rate), _col(periods)
    reason = (F.when(a.isNull() | r.isNull(), F.lit("MISSING"))
               .when(n.isNull() | (n < 0), F.lit("BAD_PERIODS")))
    return _guarded(a * F.pow(F.lit(1.0) + r, n.cast("double")), reason)


def discounted_share(i: Column, months: Column) -> Column:
    """1 - (1 + i) ** -months, to full precision also for tiny rates."""
    return F.when(i > -1, -F.expm1(-months * F.log1p(i))).otherwise(1 - F.pow(1 + i, -months))


def level_payment(principal, annual_rate, term_months) -> tuple[Column, Column]:
    """Level monthly payment of an amortising loan; principal / n at zero rate."""
    p, rate, n = _col(principal), _col(annual_rate), _col(term_months)
    i = rate / 12.0
    nd = n.cast("double")
    annuity = F.try_divide(p * i, discounted_share(i, nd))
    reason = (F.when(n.isNull() | (n <= 0), F.lit("BAD_TERM"))
               .when(rate.isNull(), F.lit("MISSING")))
    value = F.when(i == 0, F.try_divide(p, nd)).otherwise(annuity)
    return _guarded(value, reason)


def round_half_even(c, scale: int = 2) -> Column:
    """Banker's rounding to ``scale`` decimals (``bround``)."""
    return F.bround(_col(c), scale)
