"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Ratios are rounded half away from zero with exact integer
arithmetic: decimal division in Spark first rounds to six places, and a second
rounding to two places could then differ from the exact answer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- time --

def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def since(col: str | Column, start) -> Column:
    """``col >= start`` (inclusive, no upper bound); pushes down to the scan."""
    return F.col(col) >= ts_lit(start) if isinstance(col, str) else col >= ts_lit(start)


def in_year(col: str, year: int) -> Column:
    """Half-open range for one calendar year, so the scan can skip row groups."""
    return (F.col(col) >= ts_lit(f"{year:04d}-01-01")) & (F.col(col) < ts_lit(f"{year + 1:04d}-01-01"))


def weekday_name(col: str | Column) -> Column:
    """English full weekday name (Monday ... Sunday)."""
    return F.date_format(col, "EEEE")


def month_start(col: str | Column) -> Column:
    return F.trunc(F.to_date(col), "month")


def week_start(col: str | Column) -> Column:
    """The Monday of the week holding ``col``."""
    return F.date_trunc("week", col).cast("date")


def minutes_start(col: str, minutes: int) -> Column:
    """Start of the period of so many minutes, a divisor of 60, that holds the zone-less time ``col``.

    ``date_trunc`` would go through the session's time zone, where an hour a year is missing.
    """
    return F.expr(f"{col} - make_dt_interval(0, 0, minute({col}) % {minutes}, extract(SECOND FROM {col}))")


def whole_seconds(earlier: Column, later: Column) -> Column:
    """Whole seconds between two zone-less times, whatever the session's time zone."""
    return (later - earlier).cast("interval second").cast("bigint")


def every_seventh_day(first: str, last: str) -> list[dt.date]:
    """``first`` and each seventh day after it, up to ``last`` inclusive."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [start + dt.timedelta(days=7 * i) for i in range((end - start).days // 7 + 1)]


# ------------------------------------------------------------- channels --

def clean_source(col: str = "utm_source") -> Column:
    """utm_source trimmed of blanks and lower-cased (NULL stays NULL)."""
    return F.lower(F.trim(F.col(col)))


def channel_or_direct(col: str = "utm_source") -> Column:
    """Cleaned utm_source, or ``direct`` for untagged (NULL or empty) visits."""
    cleaned = clean_source(col)
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("direct")).otherwise(cleaned)


# --------------------------------------------------------------- paths --

def page_path(col: str = "pageview_url") -> Column:
    """Normalised path: query string removed, lower-cased, trailing '/' removed.

    A path made only of slashes becomes '/'.
    """
    no_query = F.split_part(F.col(col), F.lit("?"), F.lit(1))
    lowered = F.lower(no_query)
    stripped = F.regexp_replace(lowered, r"/+$", "")
    return F.when((stripped == "") & lowered.startswith("/"), F.lit("/")).otherwise(stripped)


# -------------------------------------------------------------- ratios --

def _unscaled(col: Column, scale: int) -> Column:
    """An exact integer value of ``col * 10**scale`` as decimal(38,0)."""
    if scale:
        return (col * F.lit(10 ** scale)).cast("decimal(38,0)")
    return col.cast("decimal(38,0)")


def _round_half_away(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for integral decimals; NULL if den is 0."""
    abs_num, abs_den = F.abs(num), F.abs(den)
    quotient = F.call_function("div", (abs_num * 2 + abs_den).cast("decimal(38,0)"),
                               (abs_den * 2).cast("decimal(38,0)"))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    return F.when(den != 0, signed)


def _hundredths(value: Column, out_type: str) -> Column:
    return (value.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(out_type)


def ratio(num: Column, den: Column, *, num_scale: int = 0, den_scale: int = 0,
          factor: int = 1, out_type: str = "decimal(38,2)") -> Column:
    """``factor * num / den`` rounded half away from zero to two places, exactly.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands
    (2 for money, 0 for counts).  NULL when ``den`` is 0 or NULL.
    """
    n = _unscaled(num, num_scale) * F.lit(factor * 100 * 10 ** den_scale)
    d = _unscaled(den, den_scale) * F.lit(10 ** num_scale)
    return _hundredths(_round_half_away(n.cast("decimal(38,0)"), d.cast("decimal(38,0)")), out_type)


def percent(num: Column, den: Column, out_type: str = "decimal(12,2)") -> Column:
    """100 * num / den for counts, rounded half away from zero to two places."""
    return ratio(num, den, factor=100, out_type=out_type)


def money_percent(num: Column, den: Column, out_type: str = "decimal(12,2)") -> Column:
    """100 * num / den for two money amounts."""
    return ratio(num, den, num_scale=2, den_scale=2, factor=100, out_type=out_type)


def money_per(amount: Column, count: Column, out_type: str = "decimal(38,2)") -> Column:
    """A money amount divided by a count, to the cent."""
    return ratio(amount, count, num_scale=2, out_type=out_type)


def mean_2dp(total: Column, count: Column, out_type: str = "decimal(12,2)") -> Column:
    """Mean of integers from their sum and count, to two places."""
    return ratio(total, count, out_type=out_type)


def round_money(col: Column, out_type: str = "decimal(38,2)") -> Column:
    """Round a money sum half away from zero to cents."""
    return F.round(col, 2).cast(out_type)
