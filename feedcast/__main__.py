"""Command line: run one job over a folder of tables.

    python -m feedcast list
    python -m feedcast run air_training_set --tables /data/feeds --out /data/out/air_training_set
    python -m feedcast run bike_history --tables /data/feeds --param station_id=42000017 --show 20

``--param name=value`` passes keyword arguments (as integers where the job declares them).
``--out`` writes the result as Parquet (the folder must not exist yet);
``--show`` prints rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedcast.plans import messages, modelling, onboarding, preparation, repair, reports, validation
from feedcast.streaming import archive, smoothing

MODULES = (preparation, messages, reports, modelling, onboarding, validation, repair, archive, smoothing)


def jobs() -> dict:
    """Public jobs: functions of (spark, tables_dir, ...) defined in the job modules."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                out[name] = fn
    return out


def _value(job, name: str, text: str):
    """A parameter's text, as an integer if the job declares one."""
    declared = inspect.signature(job).parameters.get(name)
    return int(text) if declared is not None and "int" in str(declared.annotation) else text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="feedcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the tables")
    run.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m feedcast list`")
    kwargs = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedcast-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables, **{k: _value(registry[args.job], k, v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
