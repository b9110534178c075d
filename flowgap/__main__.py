"""Run one job from the command line and store its result as Parquet.

    python -m flowgap <job> <data_dir> <output_path> [--param name=value ...]
    python -m flowgap --list

``data_dir`` holds the stored tables as ``<table>.parquet``. Parameter values
are read as Python literals when possible (``links=[4000,12000]``,
``port=1024``), otherwise as text (``direction=received``).
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import sys

MODULES = ["estimate", "reduction", "model", "packets", "diagnostics", "catalog", "ingest", "incremental"]


def jobs() -> dict:
    """Every job: public functions of the job modules taking ``(spark, data_dir, ...)``."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(f"flowgap.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[fname] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flowgap", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:24s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a job name (see --list), a data folder and an output path")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"flowgap-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
