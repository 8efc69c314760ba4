"""Run one ready-made job from the command line.

    python -m inflow list
    python -m inflow <job> <data_dir> [--show N] [--output PATH] [--format parquet]

Without ``--output`` the first rows are printed; with it the whole result is
written as a table (date-partitioned when it has a ``date`` column).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import inflow.plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of the ``plans`` package, by name."""
    found = {}
    for mod in pkgutil.iter_modules(inflow.plans.__path__):
        if mod.name.startswith("_"):
            continue
        module = importlib.import_module(f"inflow.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m inflow", description="Run one inflow job over a data folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with the standard tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the whole result to this path")
    parser.add_argument("--format", default="parquet", help="output format when writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = SparkSession.builder.appName(f"inflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if "date" in result.columns:
            writer = writer.partitionBy("date")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
