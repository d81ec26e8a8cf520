"""Run one job from the command line and write its result as Parquet.

    python -m convene JOB DATA_FOLDER --out OUTPUT_FOLDER [name=value ...]

Parameters are passed to the job by name and read in the type of their default
value; lists are written with commas (labels=1,3). ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import convene.plans
from convene.session import build_session


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(convene.plans.__path__):
        if info.name.startswith("_") or info.name == "sql":
            continue
        mod = importlib.import_module(f"convene.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def _value(text: str, default):
    """``text`` in the type of the parameter's default value; text stays as it is."""
    if isinstance(default, bool):
        return text.lower() == "true"
    if isinstance(default, (int, float)):
        return type(default)(text)
    if isinstance(default, (tuple, list)):
        return [_value(t, default[0]) for t in text.split(",") if t]
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m convene", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="print the jobs and exit")
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    args = parser.parse_args(argv)
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    kwargs = dict(p.split("=", 1) for p in args.params)
    declared = inspect.signature(table[args.job]).parameters
    if unknown := kwargs.keys() - declared.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    kwargs = {k: _value(v, declared[k].default) for k, v in kwargs.items()}
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    df = table[args.job](spark, args.data, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=80)
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
