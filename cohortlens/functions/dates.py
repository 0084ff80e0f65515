"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def month_text(d) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_month(ts) -> Column:
    """'yyyy-MM' of the UTC calendar date of a timestamp."""
    return month_text(utc_date(ts))


def week_start(d) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 2 days past Sunday.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def days_between(start_date, end_date) -> Column:
    """Whole days from ``start_date`` to ``end_date``."""
    return F.datediff(_col(end_date), _col(start_date))


def day_start_micros(d) -> Column:
    """Epoch microseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(d)).cast("long") * MICROS_PER_DAY
