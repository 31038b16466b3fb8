"""Command line: ``python -m runlens list``, ``run JOB DATA_DIR``, ``sql TEXT DATA_DIR``
and ``file FOLDER NAME DATA_DIR``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from runlens.jobs import all_jobs
from runlens.operators.sql import run_file, run_script, split_statements
from runlens.sources.tables import HISTORY_TABLES, register_tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    own = sub.add_parser("sql", help="run SQL statements over a folder of Parquet tables")
    own.add_argument("text", help="one or more statements, separated by semicolons; may hold :name markers")
    own.add_argument("data_dir")
    file = sub.add_parser("file", help="run a PySpark script over a folder of Parquet tables")
    file.add_argument("folder")
    file.add_argument("name", help="file name in the folder")
    file.add_argument("data_dir")
    file.add_argument("--result", metavar="TABLE", help="table that the script stores, to print")
    for command in (own, file):
        command.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                             help="text bound to :NAME in SQL, or handed to the script")
        command.add_argument("--table", action="append", help="table to register (default: the job-history tables)")
    for command in (run, own, file):
        command.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
        command.add_argument("--out", help="also write the result as Parquet here")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            first = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {first[0] if first else ''}")
        return 0
    if args.command == "run" and args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m runlens list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"runlens-{getattr(args, 'job', 'sql')}").getOrCreate()
    try:
        if args.command == "run":
            result = jobs[args.job](spark, args.data_dir)
        else:
            register_tables(spark, args.data_dir, args.table or HISTORY_TABLES)
            values = dict(a.split("=", 1) for a in args.arg)
            if args.command == "sql":
                result = run_script(spark, split_statements(args.text), values)
            else:
                run_file(spark, f"{args.folder.rstrip('/')}/{args.name}", values)
                result = spark.table(args.result) if args.result else spark.range(0)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            result = spark.read.parquet(args.out)  # don't run the job again to print it
        if args.show:
            result.show(args.show, truncate=False)
        print("SUCCESS")
        return 0
    except Exception as exc:
        print(f"FAILED: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
