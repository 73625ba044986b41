"""Replica storage: partitioned Parquet or ORC directories read and written
by path through Spark, plus the few file-system operations (list, delete,
move) that plain files need where a table format would use its log."""
