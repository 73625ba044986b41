"""Date expressions: month ends, the open sentinel, UTC calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import qcol
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

_MICROS_PER_DAY = 86_400_000_000


def month_end(c: Column) -> Column:
    """Last day of the month of a date; null stays null and the sentinel
    5999-12-31 is its own month end."""
    return F.last_day(c)


def open_end(spec: Scd2Spec = DEFAULT_SPEC) -> Column:
    """The open-end sentinel as a typed date literal (constant-folded)."""
    return F.lit(spec.open_end)


def is_open(spec: Scd2Spec = DEFAULT_SPEC, column: str | None = None) -> Column:
    """True for rows of an open version.  On a replica the test is on the
    partition column ``to_month`` so that it prunes partitions."""
    return qcol(column or spec.to_month) == open_end(spec)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)
