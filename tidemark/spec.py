"""Names and constants that describe an SCD2 table."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Scd2Spec:
    """Column roles of an SCD2 table.

    A version is one row and ``keys + (valid_from,)`` names it.  A version is
    open (current) while its end date is ``open_end``; ``from_month`` and
    ``to_month`` hold the last day of the month of the two validity dates and
    are the partition columns, ``to_month`` outermost.
    """

    keys: tuple[str, ...] = ("id",)
    valid_from: str = "eff_from_dt"
    valid_to: str = "eff_to_dt"
    from_month: str = "eff_from_month"
    to_month: str = "eff_to_month"
    open_end: _dt.date = _dt.date(5999, 12, 31)
    load_id: str = "load_id"
    loaded_at: str = "loaded_at"

    @property
    def version_key(self) -> list[str]:
        return [*self.keys, self.valid_from]

    @property
    def partition_columns(self) -> list[str]:
        return [self.to_month, self.from_month]

    @property
    def month_columns(self) -> list[str]:
        return [self.from_month, self.to_month]

    @property
    def date_columns(self) -> list[str]:
        return [self.valid_from, self.valid_to]

    @property
    def layout(self) -> str:
        return "/".join(self.partition_columns)

    @property
    def open_month_start(self) -> _dt.date:
        """First day of the sentinel's month: end dates from here up to the
        sentinel (exclusive) are neither open nor a real closing date."""
        return self.open_end.replace(day=1)


DEFAULT_SPEC = Scd2Spec()
