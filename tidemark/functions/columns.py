"""Safe column references.

``F.col("a.b")`` reads a nested field and ``selectExpr`` parses SQL, so a
payload column whose name holds a dot or a space would be misread.  Every
name the library takes from a schema goes through :func:`qcol`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return F.col("`" + name.replace("`", "``") + "`")


def qcols(names: Iterable[str]) -> list[Column]:
    return [qcol(n) for n in names]
