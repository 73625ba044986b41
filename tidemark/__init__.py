"""tidemark: keep type-2 slowly changing dimension (SCD2) tables current in a data lake.

A replica is a month-partitioned Parquet or ORC directory laid out as
``eff_to_month=.../eff_from_month=...``.  Every open version lives under the
``eff_to_month=5999-12-31`` prefix, so a merge only ever rewrites open
partitions whose start month is touched by a closing row, and only appends to
everything else.  All work is expressed with the Spark DataFrame API.

Modules:

* :mod:`tidemark.spec` -- column names and the open-end sentinel.
* :mod:`tidemark.functions` -- column expressions (month ends, validity, row comparison).
* :mod:`tidemark.operators` -- pure DataFrame transforms (prepare, validate, merge, checks, history).
* :mod:`tidemark.sources` -- replica reads and writes, partition file operations, staging.
* :mod:`tidemark.plans` -- write-based jobs (initial load, dynamic and staged merge, resume, ledger).
* :mod:`tidemark.streaming` -- micro-batch increment merge and load monitoring.
* :mod:`tidemark.runs` -- ready-made jobs over a folder of Parquet tables.
"""

from tidemark.spec import Scd2Spec, DEFAULT_SPEC

__all__ = ["Scd2Spec", "DEFAULT_SPEC"]
