"""Command line: ``python -m clinilake JOB SOURCE_DIR [--show N] [--out PATH]``.

Runs one job over a folder of exports and prints its first rows, or writes
the whole result as Parquet to ``--out``.  ``python -m clinilake --list``
prints the job names.  A report in which a check of severity ``error`` has failed ends the
command with status 1; the tables that the job stored stay.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinilake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--root", help="folder to store tables in; a stopped job called again with it goes on")
    parser.add_argument("--target", help="target in that folder, such as dev or prod")
    parser.add_argument("--run-id", help="name of the run to go on with")
    parser.add_argument("--rate", help="exchange rate from dollars to local currency")
    parser.add_argument("--trial-rate", help="exchange rate tried out in dev")
    parser.add_argument("--seed-path", help="CSV or Parquet file of the region lookup; by default the one among the exports")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    from clinilake.operators.quality import has_failed_checks
    from clinilake.plans.catalog import JOBS

    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error("give a job name (see --list) and a source folder")
    spark = SparkSession.builder.appName(f"clinilake-{args.job}").getOrCreate()
    where = {name: value for name in ("root", "target", "run_id", "rate", "trial_rate", "seed_path") if (value := getattr(args, name))}
    df = JOBS[args.job](spark, args.source_dir, **where)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return int(has_failed_checks(df))


if __name__ == "__main__":
    sys.exit(main())
