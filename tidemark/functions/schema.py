"""Schema helpers."""

from __future__ import annotations

from pyspark.sql.types import DataType


def sql_type(dt: DataType | None) -> str | None:
    """SQL type name in lower case without spaces, e.g. ``decimal(18,2)`` or
    ``struct<city:string,phone:string,email:string>``."""
    return None if dt is None else dt.simpleString()
