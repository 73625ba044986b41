"""Run one of the ready-made jobs from the command line.

    python -m tidemark JOB FOLDER [--output PATH] [--show N]
    spark-submit tidemark/__main__.py JOB FOLDER ...

FOLDER holds the Parquet tables ``base_versions``, ``incr_batch``,
``incr_batch2`` and ``source_state``.  The session comes from the
environment (``spark-submit`` settings or a local default); scratch tables go
under its ``spark.checkpoint.dir``.  With ``--output`` the result is written
there as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from tidemark import runs

    out = []
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ == runs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and not extra_required:
                out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result here as Parquet (a new location)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tidemark import runs

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    df = getattr(runs, args.job)(spark, args.folder)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
