"""Run one job over a folder of tables and publish its result.

    spark-submit --py-files claimsieve.zip claimsieve/__main__.py score_claims /data/tables /data/out

or, locally, ``python -m claimsieve score_claims /data/tables /data/out``. The job
is looked up by name among the batch jobs and the streaming jobs; its result is
published as a new Parquet version under the output folder (nothing there is
removed), and the published folder is printed.

Jobs that score claims also take thresholds, filters and a claims CSV:

    python -m claimsieve publish_employer_report_packs /data/tables /data/packs \\
        --claims-csv /data/claims.csv --employers EMP000001 EMP000002 --z-threshold 3

employer_options and label_summary take a claims CSV alone.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from claimsieve.functions.joins import release_statistics
from claimsieve.plans import jobs, streams
from claimsieve.plans.publish import publish
from claimsieve.plans.screening import Screening


def job_names() -> list[str]:
    """Names of the jobs that take (spark, tables_dir) and return a DataFrame."""
    names = []
    for module in (jobs, streams):
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                names.append(name)
    return sorted(set(names))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimsieve", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), help="the job to run")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("output", help="folder under which the result is published")
    chosen = parser.add_argument_group("screening", "for jobs that score claims")
    chosen.add_argument("--z-threshold", type=float, help="provider z-score above which claims are flagged")
    chosen.add_argument("--iqr-multiplier", type=float, help="width of the amount fences in interquartile ranges")
    chosen.add_argument("--window-days", type=int, help="days within which visits form a burst")
    chosen.add_argument("--min-claims", type=int, help="visits that form a burst")
    chosen.add_argument("--employers", nargs="+", help="report on these employers only")
    chosen.add_argument("--only-flagged", action="store_true", default=None, help="report on flagged claims only")
    chosen.add_argument("--claims-csv", help="CSV file or folder to read instead of the claims table")
    args = parser.parse_args(argv)
    module = jobs if hasattr(jobs, args.job) else streams
    job = getattr(module, args.job)
    options = {f.name: getattr(args, f.name) for f in fields(Screening) if getattr(args, f.name) is not None}
    accepted = inspect.signature(job).parameters
    if "employers" in options:
        options["employers"] = tuple(options["employers"])
    if options and "screening" in accepted:
        extra = {"screening": Screening(**options)}
    elif options.keys() <= accepted.keys():
        extra = options
    else:
        refused = ", ".join(sorted(options.keys() - accepted.keys()))
        parser.error(f"{args.job} takes no screening options like these: {refused}")
    spark = SparkSession.builder.appName(f"claimsieve {args.job}").getOrCreate()
    if "target" in accepted:  # the job publishes its tables itself
        job(spark, args.tables_dir, target=args.output, **extra)
        print(args.output)
    else:
        print(publish(spark, job(spark, args.tables_dir, **extra), args.output))
    release_statistics()
    return 0


if __name__ == "__main__":
    sys.exit(main())
