"""Run one job from the command line.

    python -m tidewater <job> <data_dir> [--output PATH] [--rows N]

``<job>`` is a function of ``tidewater.jobs`` (``--list`` shows them). The
result is written as Parquet to ``--output`` (replacing it), or its first
rows are shown. Session settings come from ``spark-submit`` or
``spark-defaults.conf``; set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater import jobs


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed <name>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
