"""Rules that decide whether an increment row may be merged.

A row is invalid when a key column, the start date or the end date is null,
or when the end date lies in the sentinel's month but is not the sentinel
itself (such a date is "open" to a month-based test and "closed" to a
date-based one, so it would be filed inconsistently).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import qcol
from tidemark.functions.dates import open_end
from tidemark.spec import DEFAULT_SPEC, Scd2Spec

# Reason codes, in the order the rules are tested.
REASON_NULL_KEY = "null_id"
REASON_NULL_FROM = "null_eff_from_dt"
REASON_NULL_TO = "null_eff_to_dt"
REASON_SENTINEL_MONTH = "sentinel_month_end"


def invalid_reason(spec: Scd2Spec = DEFAULT_SPEC) -> Column:
    """The first rule a row breaks, or null for a valid row."""
    key_null = None
    for k in spec.keys:
        c = qcol(k).isNull()
        key_null = c if key_null is None else (key_null | c)
    to = qcol(spec.valid_to)
    in_sentinel_month = (to >= F.lit(spec.open_month_start)) & (to < open_end(spec))
    return (
        F.when(key_null, F.lit(REASON_NULL_KEY))
        .when(qcol(spec.valid_from).isNull(), F.lit(REASON_NULL_FROM))
        .when(to.isNull(), F.lit(REASON_NULL_TO))
        .when(in_sentinel_month, F.lit(REASON_SENTINEL_MONTH))
    )


def is_valid(spec: Scd2Spec = DEFAULT_SPEC) -> Column:
    return invalid_reason(spec).isNull()


def is_closed_end(spec: Scd2Spec = DEFAULT_SPEC) -> Column:
    """End date is a real date (not the sentinel).  Null-safe: a null end date
    gives false, so apply it to valid rows."""
    return F.coalesce(qcol(spec.valid_to) != open_end(spec), F.lit(False))
