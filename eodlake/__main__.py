"""Run one eodlake job from the command line and write its result as Parquet.

    python -m eodlake bronze_load_catalog /data/eod /data/reports/bronze_load_catalog
    python -m eodlake --list

The job reads ``{tables_dir}/{name}.parquet`` inputs. Jobs that write storage of their
own (ingest, curation) put it in the folder named by ``--storage``, or else under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eodlake.plans import jobs


# Parameters of single jobs that the command line hands on.
OPTIONS = {
    "load_date": "load or snapshot to work on",
    "storage": "folder of the bronze, silver or gold layer that the job writes",
    "symbols": "comma-separated symbols to fetch",
    "start_date": "first trading day to fetch",
    "end_date": "trading day before which to stop fetching",
}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eodlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    for name, text in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=text)
    args = parser.parse_args(argv)
    catalog = available_jobs()
    if args.list:
        for name, fn in sorted(catalog.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name)}
    parameters = inspect.signature(catalog[args.job]).parameters
    for name in options.keys() - parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    for name, parameter in parameters.items():
        if name in OPTIONS and parameter.default is parameter.empty and name not in options:
            parser.error(f"{args.job} needs --{name.replace('_', '-')}")
    from eodlake.session import build_session

    spark = build_session(app_name=f"eodlake-{args.job}", master=args.master)
    catalog[args.job](spark, args.tables_dir, **options).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
