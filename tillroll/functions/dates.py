"""Calendar expressions shared by the date dimension and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Full English weekday names, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def date_key(d: Column) -> Column:
    """``yyyymmdd`` integer key of a date (null stays null)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column) -> Column:
    """The date of a ``yyyymmdd`` key."""
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def key_year(key: Column) -> Column:
    return (key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return ((key / 100).cast("int") % 100).cast("int")


def month_name(month: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def day_name(d: Column) -> Column:
    """Full English weekday name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(d) + 1)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(d) >= 5


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (TIMESTAMP_NTZ values) as a fraction, without zone conversion."""
    return F.timestamp_diff("MICROSECOND", start, end) / 3.6e9
