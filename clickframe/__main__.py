"""Run one job from the command line and store or show its result.

    python -m clickframe list
    python -m clickframe <job> <data_dir> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet
(failing if PATH exists).  Configure the session (master, ``spark.checkpoint.dir``)
through ``spark-submit`` or ``PYSPARK_SUBMIT_ARGS`` as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

MODULE_PACKAGES = ("clickframe.plans", "clickframe.streaming")


def jobs() -> dict[str, Callable]:
    """Every public function ``(spark, data_dir, ...) -> DataFrame`` of the job modules, by name."""
    found: dict[str, Callable] = {}
    for pkg_name in MODULE_PACKAGES:
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg_name}.{info.name}")
            for name, fn in vars(mod).items():
                if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                    continue
                sig = inspect.signature(fn)
                params = list(sig.parameters.values())
                extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
                if ([p.name for p in params[:2]] == ["spark", "data_dir"] and not extra_required
                        and sig.return_annotation == "DataFrame"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickframe")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from 'list' and the folder holding the tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickframe-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
