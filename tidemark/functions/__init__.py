"""Column expressions used throughout the library.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from tidemark.functions.columns import qcol, qcols
from tidemark.functions.dates import month_end, open_end, is_open, utc_date, days_between
from tidemark.functions.validity import (
    REASON_NULL_KEY,
    REASON_NULL_FROM,
    REASON_NULL_TO,
    REASON_SENTINEL_MONTH,
    invalid_reason,
    is_valid,
    is_closed_end,
)
from tidemark.functions.compare import differs, same, changed_columns
from tidemark.functions.schema import sql_type

__all__ = [
    "qcol",
    "qcols",
    "month_end",
    "open_end",
    "is_open",
    "utc_date",
    "days_between",
    "REASON_NULL_KEY",
    "REASON_NULL_FROM",
    "REASON_NULL_TO",
    "REASON_SENTINEL_MONTH",
    "invalid_reason",
    "is_valid",
    "is_closed_end",
    "differs",
    "same",
    "changed_columns",
    "sql_type",
]
