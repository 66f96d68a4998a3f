"""Calendar bucketing of a ``timestamp_ntz`` column, free of any time-zone shift.

Every period is computed from the wall-clock value as stored: ``to_date`` of a ``timestamp_ntz``
involves no zone, and weeks are found by date arithmetic rather than ``date_trunc`` (which returns
a zoned timestamp).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column) -> Column:
    """Calendar date of ``ts``."""
    return F.to_date(ts)


def monday(ts: Column) -> Column:
    """Date of the Monday that starts the week holding ``ts`` (weeks run Monday to Sunday)."""
    d = F.to_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) mod 7
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def month_number(ts: Column) -> Column:
    return F.month(ts)


def year_number(ts: Column) -> Column:
    return F.year(ts)


def year_month_label(ts: Column) -> Column:
    """``yyyy-MM``, e.g. ``2010-12``."""
    return F.date_format(ts, "yyyy-MM")


def month_year_label(ts: Column) -> Column:
    """``MM-yyyy``, e.g. ``03-2010``."""
    return F.date_format(ts, "MM-yyyy")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so a range filter on an ntz column stays a pushed-down range."""
    return F.expr(f"TIMESTAMP_NTZ'{value.strftime('%Y-%m-%d %H:%M:%S')}'")


def year_range(ts: Column, year: int) -> Column:
    """``ts`` in calendar ``year``, written as a half-open range so Parquet row groups are pruned."""
    return (ts >= ntz_literal(dt.datetime(year, 1, 1))) & (ts < ntz_literal(dt.datetime(year + 1, 1, 1)))


PERIODS = {
    "day": ("day", day),
    "week": ("week", monday),
    "month_of_year": ("month", month_number),
    "year": ("year", year_number),
    "year_month": ("year_month", year_month_label),
    "month_year": ("month_label", month_year_label),
}


def period(name: str, ts: Column) -> tuple[str, Column]:
    """``(output column name, expression)`` for a period name in ``PERIODS``."""
    try:
        col_name, fn = PERIODS[name]
    except KeyError:
        raise ValueError(f"unknown period {name!r}; expected one of {sorted(PERIODS)}") from None
    return col_name, fn(ts)
